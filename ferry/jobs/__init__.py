"""Ready-made jobs over a folder holding the source tables and the job's state tables.

Every job takes ``(spark, folder)``: the folder holds one Parquet table per
source table (``t_trade_order.parquet`` ...), the source's table listing
(``src_catalog``), its column listing (``src_columns``), the manifests
(``manifest_files``), the load ledger of earlier runs (``load_ledger``), the
old loader's state files (``marker_files``) and its staged text
(``landed_text``).  Jobs that write (warehouse tables, ledgers, files) write
under a fresh folder inside the session's shared folder and return what they
wrote, read back.
"""
