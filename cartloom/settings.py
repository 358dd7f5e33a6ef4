"""Input and warehouse configuration for the data mart jobs."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from cartloom.sources.extracts import CsvFiles, CsvFormat, Source, open_extracts
from cartloom.sources.warehouse import (
    JdbcWarehouse,
    Warehouse,
    open_warehouse,
    new_trial_warehouse_address,
)

log = logging.getLogger(__name__)

INPUT_ENV_VAR = "CARTLOOM_INPUT"
WAREHOUSE_ENV_VAR = "CARTLOOM_WAREHOUSE"
USER_ENV_VAR = "CARTLOOM_WAREHOUSE_USER"
PASSWORD_ENV_VAR = "CARTLOOM_WAREHOUSE_PASSWORD"


class SettingsError(ValueError):
    """Raised when a job is missing a required setting or receives an unsupported one."""


@dataclass(frozen=True)
class Settings:
    """Job settings. ``warehouse`` is a JDBC URL or a directory; ``patterns`` overrides the file glob per dataset."""

    input_dir: str
    warehouse: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = JdbcWarehouse.connections
    csv_format: CsvFormat = CsvFormat()
    patterns: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_environment(
        cls, input_dir: str | None = None, warehouse: str | None = None, **kwargs
    ) -> Settings:
        """Load settings from the environment, with explicit arguments taking precedence.

        Credentials are read only from the environment to keep them off the command line.
        """
        return cls(
            input_dir or _require_env_var(INPUT_ENV_VAR),
            warehouse or _require_env_var(WAREHOUSE_ENV_VAR),
            os.environ.get(USER_ENV_VAR),
            os.environ.get(PASSWORD_ENV_VAR),
            **kwargs,
        )

    @classmethod
    def or_trial(cls, spark: SparkSession, input_dir: str, **kwargs) -> Settings:
        """Load settings with ``from_environment``, falling back to a temporary warehouse if none is configured."""
        if os.environ.get(WAREHOUSE_ENV_VAR):
            return cls.from_environment(input_dir, **kwargs)
        address = new_trial_warehouse_address(spark)
        log.warning(
            "%s is not set; publishing to the throwaway warehouse %s.",
            WAREHOUSE_ENV_VAR,
            address,
        )
        return cls(input_dir, address, **kwargs)

    def open_extracts(self, spark: SparkSession) -> Source:
        if self.patterns:
            return CsvFiles(spark, self.input_dir, self.csv_format, self.patterns)
        return open_extracts(spark, self.input_dir, self.csv_format)

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        return open_warehouse(
            spark, self.warehouse, self.user, self.password, self.connections
        )


def _require_env_var(name: str) -> str:
    if not os.environ.get(name):
        raise SettingsError(f"{name} is not set, and no option takes its place.")
    return os.environ[name]
