"""Reading trip files, landing them into bronze, and publishing views and tables."""
