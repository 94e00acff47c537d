"""Tables whose rows are replaced key by key, at the cost of the keys that change.

An update only appends the new rows of its keys, as a numbered *delivery*, and readers take each key from the
latest delivery that has it. When deliveries pile up, the small recent ones are merged; a large old one is
rewritten only once as many rows have come after it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditmarts.sources.published import Draft, Table

MAX_DELIVERIES = 16

_DELIVERY = "_delivery"


class UpsertTable:
    """``table`` with the columns of ``schema``; ``keys`` are never null, and a key may have several rows."""

    def __init__(self, table: Table, keys: Sequence[str], schema: str | StructType):
        self.table = table
        self.keys = list(keys)
        if not table.exists():
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            table.clear(
                StructType(list(fields)).add(_DELIVERY, "long"),
                {"keys": self.keys, "deliveries": {}},
            )
        elif "keys" not in table.version().notes:
            adopted = self._stage(table.read())
            self._publish(adopted, list(adopted.base.segments))

    def rows_of(self, changes: DataFrame) -> DataFrame:
        """The current rows of the keys in ``changes``. Files are sorted, so most outside their range are skipped."""
        low, high = changes.agg(F.min(self.keys[0]), F.max(self.keys[0])).first()
        near = self.table.read().where(F.col(self.keys[0]).between(low, high))
        return _keep_latest_delivery(
            near.join(changes.select(self.keys).distinct(), self.keys, "left_semi"),
            self.keys,
        )

    def update(self, rows: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Put ``rows`` in place of all earlier rows of their keys, and return them as they were written."""
        draft = self._stage(rows)
        sizes = self._publish(draft, [], notes)
        if len(sizes) > MAX_DELIVERIES:
            *older, last = sizes
            merging = [last, older.pop()]
            while older and sizes[older[-1]] <= sum(sizes[name] for name in merging):
                merging.append(older.pop())
            self._publish(
                self._stage(_keep_latest_delivery(self.table.read(merging), self.keys)),
                merging,
            )
        return draft.read().drop(_DELIVERY)

    def _stage(self, rows: DataFrame) -> Draft:
        numbered = rows.withColumn(
            _DELIVERY, F.lit(self.table.version().number).cast("long")
        )
        return self.table.stage(numbered.sortWithinPartitions(self.keys))

    def _publish(
        self, draft: Draft, replacing: list[str], notes: Mapping | None = None
    ) -> dict[str, int]:
        earlier = draft.base.notes.get("deliveries", {})
        sizes = {name: size for name, size in earlier.items() if name not in replacing}
        sizes |= dict.fromkeys(draft.segments, draft.row_count)
        draft.publish(
            replacing, {**(notes or {}), "keys": self.keys, "deliveries": sizes}
        )
        return sizes


def read_current_rows(table: Table) -> DataFrame:
    """The rows of any published table; for a keyed one, only those that no later delivery has replaced."""
    keys = table.version().notes.get("keys")
    return _keep_latest_delivery(table.read(), keys) if keys else table.read()


def _keep_latest_delivery(rows: DataFrame, keys: list[str]) -> DataFrame:
    age = F.rank().over(Window.partitionBy(keys).orderBy(F.desc(_DELIVERY)))
    return rows.withColumn(_DELIVERY, age).where(F.col(_DELIVERY) == 1).drop(_DELIVERY)
