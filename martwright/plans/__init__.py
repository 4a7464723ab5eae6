"""DataFrame transformations that build the marts. Nothing here writes to a target table."""
