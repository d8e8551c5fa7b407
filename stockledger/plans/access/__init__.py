"""Access control jobs for users, grants and pick lists."""
