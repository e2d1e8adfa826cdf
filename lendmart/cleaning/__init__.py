"""Transform raw records into silver tables by parsing, repairing and deduplicating them."""
