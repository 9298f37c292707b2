"""Native column expressions. Invalid input produces null instead of raising an error."""
