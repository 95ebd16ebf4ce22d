"""End-to-end jobs (``jobs``) and per-table-directory entry functions (``entrypoints``)."""
