"""Client dimensions: keys, change history and referential integrity with the fact tables."""
