"""Sources and sinks: the ledger and side tables, stored tables and views."""
