"""Reading staging exports and writing warehouse tables."""

from kirana.sources.staging import (
    MissingColumnError,
    Staging,
    bind_schema,
    read_staging,
    read_table,
)

__all__ = ["MissingColumnError", "Staging", "bind_schema", "read_staging", "read_table"]
