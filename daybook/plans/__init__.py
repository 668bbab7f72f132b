"""Dataset builders: daily snapshot tables, the silver tables and the reporting views."""
