"""Exception types that let callers distinguish between job failures."""


class TerraceError(Exception):
    """Base class for all errors the library raises explicitly."""


class SchemaMismatch(TerraceError):
    """The incoming columns or types do not match the table schema."""


class IncompatibleTableError(TerraceError):
    """The table is not stored or configured the way the job requires."""


class VersionNotFoundError(TerraceError):
    """The requested table version was never committed."""


class CommitConflictError(TerraceError):
    """A concurrent writer committed to the table during this write."""


class DuplicateKeyError(TerraceError):
    """The source batch for a merge contains a duplicate or disallowed key."""


class CheckFailedError(TerraceError):
    """A quality gate, reconciliation or task failed. Its report has already been written."""


class RunCancelledError(TerraceError):
    """The run was cancelled and stopped before its next commit."""
