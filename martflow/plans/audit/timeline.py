"""Parse and update the timeline of numbered events in a log row's ``step_execution_obj``.

While the hooks process a row, the payload is flattened into intermediate columns:

- ``events``: the events as comma-separated JSON objects. New events are appended to this string,
  which preserves all fields of stored events regardless of their schema.
- ``stamps``: each event's type and timestamp, used to detect duplicate calls.
- ``query_id_start`` and ``query_id_end``.
- ``step_fields``: a JSON string of all fields except the timeline, as set by the last hook.

Each payload is therefore parsed at most once and serialized once, however many hooks update it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.payloads import (
    json_object,
    add_json_members,
    parse_json_column,
    build_struct,
)
from martflow.functions.times import millis_text
from martflow.plans.audit.records import LOG_COLUMNS, STARTED

_STORED_STEP_TYPE = """struct<query_id_start:string, query_id_end:string,
    execution_timeline:array<struct<step_type:string, timestamp:string>>>"""

# Log level and title for each event type. Model events append the model name to the title.
_EVENT_TYPES = {
    "JOB_START": ("Info", "Job Started"),
    "MODEL_START": ("Info", "Model Started: "),
    "MODEL_COMPLETE": ("Info", "Model Completed: "),
    "MODEL_FAILED": ("Error", "Model Failed: "),
    "JOB_COMPLETE": ("Info", "Job Completed"),
    "JOB_FAILED": ("Error", "Job Failed"),
}


@dataclass(frozen=True)
class Event:
    """A timeline event with a ``step_type``, a timestamp column ``at`` and optional ``details``."""

    step_type: str
    at: str
    details: dict[str, Column | str] = field(default_factory=dict)

    def begins_timeline(self) -> dict[str, Column]:
        """Return ``events`` and ``stamps`` for a new timeline containing only this event."""
        return {"events": self._json(F.lit(1)), "stamps": F.array(self._stamp())}

    def extends_timeline(self) -> dict[str, Column]:
        """Return ``events`` and ``stamps`` with this event appended as the next numbered step."""
        return {
            "events": F.concat_ws(
                ",", "events", self._json(F.expr("size(stamps) + 1"))
            ),
            "stamps": F.array_append("stamps", self._stamp()),
        }

    def extends_timeline_once(self) -> dict[str, Column]:
        """Like :meth:`extends_timeline`, but skip duplicates with the same type and timestamp."""
        is_duplicate = F.array_contains("stamps", self._stamp())
        return {
            name: F.when(is_duplicate, F.col(name)).otherwise(extended)
            for name, extended in self.extends_timeline().items()
        }

    def _stamp(self) -> Column:
        return build_struct(
            step_type=F.lit(self.step_type), timestamp=millis_text(self.at)
        )

    def _json(self, step_number: Column) -> Column:
        level, title = map(F.lit, _EVENT_TYPES[self.step_type])
        if self.step_type.startswith("MODEL"):
            title = F.concat(title, "model_name")
        return json_object(
            step_number=step_number,
            timestamp=millis_text(self.at),
            level=level,
            step_type=F.lit(self.step_type),
            title=title,
            **self.details,
        )


def unpack_models(rows: DataFrame) -> DataFrame:
    """Unpack stored MODEL rows and add the ``destination_table`` column that the hooks need."""
    details = {
        "query_id": "query_id_start",
        "content": build_struct(model="model_name"),
    }
    unpacked = _parse_timeline(rows, Event("MODEL_START", STARTED, details))
    full_name = parse_json_column("destination_obj", "string", "full_name")
    return unpacked.withColumn("destination_table", full_name)


def unpack_jobs(rows: DataFrame) -> DataFrame:
    """Unpack stored JOB rows for the hooks."""
    return _parse_timeline(rows, Event("JOB_START", STARTED))


def _parse_timeline(rows: DataFrame, start_event: Event) -> DataFrame:
    """Parse the timeline, falling back to ``start_event`` if it is missing, empty or malformed."""
    parsed = rows.withColumns(
        {
            "step": parse_json_column("step_execution_obj", _STORED_STEP_TYPE),
            "array_text": F.get_json_object(
                "step_execution_obj", "$.execution_timeline"
            ),
        }
    ).select("*", "step.*")
    stored_columns = {
        "events": F.expr("substr(array_text, 2, length(array_text) - 2)"),
        "stamps": F.col("execution_timeline"),
    }
    has_events = F.expr("array_size(execution_timeline) > 0")
    return parsed.withColumns(
        {
            name: F.when(has_events, stored_columns[name]).otherwise(fallback)
            for name, fallback in start_event.begins_timeline().items()
        }
    )


def pack(rows: DataFrame) -> DataFrame:
    """Serialize the intermediate columns to ``step_execution_obj`` and select the log columns."""
    payload = add_json_members(
        "step_fields", execution_timeline=F.expr("concat('[', events, ']')")
    )
    return rows.withColumn("step_execution_obj", payload).selectExpr(*LOG_COLUMNS)


def explode_events(fields_ddl: str) -> Column:
    """Explode the timeline into a zero-based ``place`` and an ``event`` typed by ``fields_ddl``."""
    events = parse_json_column(
        "step_execution_obj", f"array<struct<{fields_ddl}>>", "execution_timeline"
    )
    return F.posexplode(events).alias("place", "event")
