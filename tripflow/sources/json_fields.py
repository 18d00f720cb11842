"""The fields that JSON documents really hold, whatever schema was agreed on."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {dict: "object", list: "list", str: "text", bool: "boolean", int: "number", float: "number"}


def _not_json(constant: str):
    raise ValueError(f"{constant} is no JSON value")


def fields_of(body: str | None) -> set[tuple[str, str]]:
    """(path, type) of every value inside a JSON object; nothing for any other text.

    Inner fields are joined by '.', list elements are '[]' and nulls have no type.
    """
    try:
        document = json.loads(body or "", parse_constant=_not_json, parse_int=float)
    except ValueError:
        return set()
    found = set()
    left = [("", document)] if isinstance(document, dict) else []
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, KINDS[type(v)]) for p, v in inner if v is not None)
        left += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def json_fields(documents: DataFrame, body: str, page: str) -> DataFrame:
    """Every path and type in the documents: its first page, and how many records have it.

    Each task adds up its own documents, so only a few rows for each field are shuffled.
    """
    def count(batches):
        import pandas as pd
        for rows in batches:
            records, first = Counter(), {}
            for text, number in zip(rows["body"], rows["page"]):
                for field in fields_of(text):
                    records[field] += 1
                    first[field] = min(number, first.get(field, number))
            yield pd.DataFrame([(*f, first[f], n) for f, n in records.items()], columns=["path", "json_type", "first_page", "records"])

    read = documents.filter(F.col(body).isNotNull()).select(F.col(body).alias("body"), F.col(page).cast("int").alias("page"))
    return read.mapInPandas(count, "path string, json_type string, first_page int, records bigint").groupBy("path", "json_type").agg(
        F.min("first_page").alias("first_page"), F.sum("records").alias("records"))
