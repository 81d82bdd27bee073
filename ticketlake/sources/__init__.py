"""Sources and sinks: raw tables, file exports, databases, mail and audits."""

from ticketlake.sources.raw import RawTables, read_table

__all__ = ["RawTables", "read_table"]
