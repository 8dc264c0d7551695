"""Stand-alone programs that jobs stream rows through."""
