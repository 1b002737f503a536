"""Panel settings loaded from a TOML file: the years to include and the formats used by the reporting offices."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from importlib.resources import files as package_files

from pyspark.sql import SparkSession

from panelkit.errors import InputError
from panelkit.sources import files
from panelkit.sources.inputs import Inputs
from panelkit.vocabulary import PANEL_YEARS, Spellings

DEFAULT_FILE = "panel_settings.toml"


@dataclass(frozen=True)
class Settings:
    """A panel's ``years``, plus defaults for the :class:`~panelkit.sources.inputs.Inputs` options of the same names."""

    years: Sequence[int] = PANEL_YEARS
    date_formats: Sequence[str] = ()
    file_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)
    spellings: Spellings = Spellings()

    def applied_to(self, inputs: Inputs) -> Inputs:
        """Return a copy of ``inputs`` with these settings applied to any options left at their defaults."""
        spelling_lists = zip(inputs.spellings, Spellings(), self.spellings)
        return replace(
            inputs,
            date_formats=inputs.date_formats or self.date_formats,
            file_columns={**self.file_columns, **inputs.file_columns},
            spellings=Spellings(
                *(
                    conf if tuple(val) == default else val
                    for val, default, conf in spelling_lists
                )
            ),
        )


def parse_settings(text: str) -> Settings:
    """Parse TOML settings. Raises ``InputError`` on an unknown key or a value that isn't a list of the right type."""
    try:
        config = tomllib.loads(text)
        spellings = config.pop("spellings", {})
        file_columns = config.pop("file_columns", {})
        for name, values in (config | spellings | file_columns).items():
            expected_type = int if name == "years" else str
            if not (
                isinstance(values, list)
                and all(isinstance(value, expected_type) for value in values)
            ):
                raise TypeError(f"{name} must be a list of {expected_type.__name__}")
        return Settings(
            **config, file_columns=file_columns, spellings=Spellings(**spellings)
        )
    except (tomllib.TOMLDecodeError, TypeError) as error:
        raise InputError(f"the settings can't be read: {error}") from error


def read_settings(spark: SparkSession, path: str | None) -> Settings:
    """Read the settings file at ``path``, or the packaged defaults if ``path`` is None."""
    if path is None:
        return parse_settings(
            package_files(__package__)
            .joinpath(DEFAULT_FILE)
            .read_text(encoding="utf-8")
        )
    if not files.is_file(spark, path):
        raise InputError(f"the settings file is missing: {path}")
    return parse_settings(files.read_text_file(spark, path))
