"""The four-layer warehouse: raw landing tables, staging and intermediate views, and the marts."""
