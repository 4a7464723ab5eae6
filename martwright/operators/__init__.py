"""Generic DataFrame operators with no business logic for shops, orders or channels."""
