"""Complete jobs over a folder of tables (see ``batch``)."""
