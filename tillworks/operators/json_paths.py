"""Counting the paths and types in JSON documents whose structure is not known beforehand.

Each document is reduced where it lies to a count per path, with the paths as 64-bit digests. Only
those outlines are shuffled to drop repeated documents. What a digest stands for travels beside
them, once per batch.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, count, inline
from pyspark.sql.pandas.types import from_arrow_schema

from tillworks.operators.dedup import first_per_key

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    RecursionError: "too_deep",
}
_PATH_COLUMNS = ("json_path", "json_type")
_PATH_SUMMARY_SCHEMA = pa.schema(
    {
        "id": pa.string(),
        "seen": pa.timestamp("us", "UTC"),
        "json_path": pa.string(),
        "json_type": pa.string(),
        "digests": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int32()),
    }
)


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Per path and type: the documents that have it, its occurrences and when it was first seen.

    ``documents`` has an ``id`` that copies share, the time ``seen`` and the JSON ``text``. Text
    that isn't JSON is skipped. Text nested deeper than the parser can follow, some thousands of
    levels, is reported under the path ``$`` with the type ``too_deep``.
    """
    return (
        first_per_key(_summarise_paths(documents), ["id", *_PATH_COLUMNS], ["id"])
        .select("id", "seen", *_PATH_COLUMNS, inline(arrays_zip("digests", "counts")))
        # Grouping by the mostly null names keeps text out of the aggregates of the large input.
        .groupBy("digests", *_PATH_COLUMNS)
        .agg(
            count("id").alias("ids"),
            F.sum("counts").alias("uses"),
            F.min("seen").alias("seen"),
        )
        .groupBy("digests")
        .agg(
            *(F.max(part).alias(part) for part in _PATH_COLUMNS),
            F.sum("ids").alias("documents"),
            F.sum("uses").alias("occurrences"),
            F.min("seen").alias("first_seen"),
        )
        .drop("digests")
    )


def _summarise_paths(documents: DataFrame) -> DataFrame:
    """A row of digests and counts per document, and a row without ``id`` naming each digest."""

    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def count_paths(text: str) -> Counter:
        try:
            values = [("$", json.loads(text, parse_int=float, parse_constant=refuse))]
        except RecursionError as refusal:
            values = [("$", refusal)]
        except ValueError:
            values = []
        for path, value in values:
            if type(value) is dict:
                values += [(f"{path}.{key}", member) for key, member in value.items()]
            elif type(value) is list:
                values += [(f"{path}[]", element) for element in value]
        return Counter([(path, type(value)) for path, value in values])

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows = {}, []
            distinct = batch.take(pc.index_in(batch["id"].unique(), batch["id"]))
            for document_id, seen, text in zip(
                *distinct.to_pydict().values(), strict=True
            ):
                counts = count_paths(text)
                for path, kind in [place for place in counts if place not in digests]:
                    spelt = path.encode(errors="replace")
                    digest = hashlib.blake2b(
                        spelt, digest_size=8, person=kind.__name__.encode()
                    )
                    digests[path, kind] = code = int.from_bytes(
                        digest.digest(), signed=True
                    )
                    rows.append(
                        (None, None, spelt.decode(), _JSON_TYPES[kind], [code], [0])
                    )
                codes = [digests[place] for place in counts]
                rows.append(
                    (document_id, seen, None, None, codes, list(counts.values()))
                )
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_PATH_SUMMARY_SCHEMA))
            )

    return documents.select("id", "seen", "text").mapInArrow(
        outline, from_arrow_schema(_PATH_SUMMARY_SCHEMA)
    )
