"""Intermediate tables in the cluster's shared folder."""

from quietfeed.session import written_copy as stored

__all__ = ["stored"]
