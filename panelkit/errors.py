"""Exceptions raised to fail a job rather than publish incorrect results."""


class PanelkitError(Exception):
    """Base class for all panelkit errors."""


class InputError(PanelkitError):
    """An input, a stage or a required column is missing or unreadable."""


class OutputError(PanelkitError):
    """No safe output location is available for a result."""
