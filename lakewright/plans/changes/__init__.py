"""Change data capture (CDC): process a database's change feed and rebuild the student table from it."""
