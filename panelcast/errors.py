"""Exceptions that jobs raise for expected failures, with actionable messages."""


class PanelcastError(Exception):
    """Base class for all panelcast errors."""


class MissingInputError(PanelcastError):
    """A required table, file or model is missing, incomplete or unusable."""


class MissingColumnsError(PanelcastError):
    """A table is missing required columns."""


class BadRecordError(PanelcastError):
    """A CSV file is malformed or, in strict mode, a record has too many fields."""


class SizeLimitError(PanelcastError):
    """Data that must fit in one process, such as a model or a vocabulary, is too large."""
