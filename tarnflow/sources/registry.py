"""Schema registry holding all versions of each topic's value schema."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from tarnflow.operators.formats import ValueFormat, value_format

REGISTRY_SCHEMA = "schema_id long, subject string, version_no int, schema_type string, schema_text string"

# Maps registry schema types to value format names.
_FORMATS = {"avro": "avro", "struct": "json"}


def get_value_subject(topic: str) -> str:
    """Return the subject under which a topic's value schemas are registered."""
    return f"{topic}-value"


@dataclass(frozen=True)
class SchemaVersion:
    schema_id: int
    subject: str
    version_no: int
    schema_type: str
    schema_text: str

    @property
    def format_name(self) -> str:
        return _FORMATS.get(self.schema_type, self.schema_type)

    @property
    def format(self) -> ValueFormat:
        return value_format(self.schema_text, self.format_name, self.schema_id)


class SchemaRegistry:
    """A snapshot of the registry taken at load time, so a job's schemas cannot change while it runs."""

    def __init__(self, versions: Iterable[SchemaVersion]):
        self.versions = sorted(
            versions, key=lambda version: (version.version_no, version.schema_id)
        )

    @classmethod
    def from_table(cls, registry_df: DataFrame) -> SchemaRegistry:
        """Load a registry table. It is safe to collect: it has one row per schema version, regardless of traffic."""
        rows = registry_df.select(
            *(field.name for field in fields(SchemaVersion))
        ).collect()
        return cls(SchemaVersion(*row) for row in rows)

    def history(self, topic: str) -> list[SchemaVersion]:
        """Return the topic's schema versions, oldest first."""
        versions = [
            version
            for version in self.versions
            if version.subject == get_value_subject(topic)
        ]
        if not versions:
            raise LookupError(
                f"no schema is registered under {get_value_subject(topic)}"
            )
        return versions

    def formats(self, topic: str) -> dict[int, ValueFormat]:
        """Return the topic's value formats, keyed by version number."""
        return {version.version_no: version.format for version in self.history(topic)}

    def latest(self, topic: str) -> SchemaVersion:
        return self.history(topic)[-1]
