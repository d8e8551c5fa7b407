"""Store and category entitlements, computed in bulk for all users.

Grants control what a user is shown. They are not a security boundary: anyone with read access to
the underlying files can bypass them.
"""
