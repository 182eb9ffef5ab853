"""End-to-end dataflows: the sync of one table or a manifest, and migrations."""

from ferry.plans.sync import LoadPlan, Sync, SyncOptions, TargetCollision

__all__ = ["LoadPlan", "Sync", "SyncOptions", "TargetCollision"]
