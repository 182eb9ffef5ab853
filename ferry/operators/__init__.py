"""DataFrame-to-DataFrame steps of the sync and its reports.

* ``windows``     – load windows over a source table and checks of its time column.
* ``manifests``   – manifest parsing, name mapping, validation and collisions.
* ``ledger``      – watermarks, due loads and reports over the load ledger.
* ``markers``     – the old loader's flag and date files.
* ``schemas``     – source column listings: type mapping and drift.
* ``splits``      – planning parallel reads of a load window.
* ``text_safety`` – values a delimited text table cannot hold.
* ``landed``      – the old loader's staged text copy.
"""
