"""Numbers read out of JSON documents: model scores and annotated areas.

A value counts when it is a JSON number, or a JSON string holding a decimal
number (``"0.74"``). JSON null, other strings, booleans, objects and arrays,
missing keys, NULL documents and text that is not JSON all give NULL. Keys
are matched case-sensitively; key order and extra keys do not matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The five score bands: lower edges of bands 2 to 5 and the top of band 5.
BAND_EDGES = (0.6, 0.74, 0.83, 0.94)
BAND_TOP = 1.0


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` reads it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def strict_json(doc: Column, schema: str) -> Column:
    """``doc`` read as ``schema``, or NULL unless the whole text is one JSON value.

    Read alone, a value ends at its closing brace and what follows is ignored.
    As the only element of an array it has to be followed by the array's end.
    """
    array = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), f"array<{schema}>", STRICT)
    return once(array, lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0))))


def decimal_number(text: Column) -> Column:
    """A decimal number given as text; objects and arrays come as JSON text and give NULL."""
    return once(text, lambda t: F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")))


def key_number(doc: Column, key: Column) -> Column:
    """The number under a top-level key, given per row, of a JSON object."""
    return decimal_number(F.try_element_at(strict_json(doc, "map<string,string>"), key))


def model_score(predictions: Column) -> Column:
    """``predictions.score.value`` as a double, or NULL."""
    return decimal_number(strict_json(predictions, "struct<score:struct<value:string>>")["score"]["value"])


def score_band(score: Column) -> Column:
    """Band 1 to 5 of a score; NULL for NULL and for scores above 1."""
    b2, b3, b4, b5 = BAND_EDGES
    return (
        F.when(score < b2, 1)
        .when(score < b3, 2)
        .when(score < b4, 3)
        .when(score < b5, 4)
        .when(score <= BAND_TOP, 5)
    )


def score_form(predictions: Column) -> Column:
    """How the score is written in ``predictions``.

    One of null_predictions, not_json, no_score, null_value, quoted_number,
    other_value, number.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), predictions, F.lit("]")))

    def form_of_value(value: Column) -> Column:
        text = F.try_variant_get(value, "$", "string")
        quoted = F.when(text.rlike(DECIMAL_TEXT), "quoted_number").otherwise("other_value")
        return once(
            F.schema_of_variant(value),
            lambda kind: F.when(kind.isNull(), "no_score")
            .when(kind == "VOID", "null_value")
            .when(kind == "STRING", quoted)
            .when(kind.rlike("^(DECIMAL.*|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)$"), "number")
            .otherwise("other_value"),
        )

    def form_of_document(a: Column) -> Column:
        whole = F.try_variant_get(a, "$[1]", "variant").isNull() & F.schema_of_variant(F.try_variant_get(a, "$[0]", "variant")).startswith("OBJECT")
        return F.when(whole, once(F.try_variant_get(a, "$[0].score.value", "variant"), form_of_value)).otherwise("not_json")

    return F.when(predictions.isNull(), "null_predictions").otherwise(once(alone, form_of_document))
