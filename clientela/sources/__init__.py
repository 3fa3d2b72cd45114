"""Data sources and sinks: raw tables, file feeds, warehouse tables and the working directory."""
