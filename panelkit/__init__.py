"""Turn messy demographic tables into complete state, year and sex panels on Apache Spark."""

from panelkit.errors import InputError, OutputError, PanelkitError
from panelkit.session import build_session
from panelkit.sources.inputs import Inputs
from panelkit.vocabulary import Spellings

__all__ = [
    "InputError",
    "Inputs",
    "OutputError",
    "PanelkitError",
    "Spellings",
    "build_session",
]
