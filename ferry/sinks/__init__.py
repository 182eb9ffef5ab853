"""Where rows go: warehouse tables, the load ledger and delimited text files."""

from ferry.sinks.delimited import read_delimited, write_delimited
from ferry.sinks.ledger import Ledger
from ferry.sinks.warehouse import SchemaMismatch, Warehouse

__all__ = ["Ledger", "SchemaMismatch", "Warehouse", "read_delimited", "write_delimited"]
