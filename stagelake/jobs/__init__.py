"""Jobs that take stage and database locations, write tables, and are safe to rerun."""
