"""Scoring requests: JSON payload text to typed inputs, defaults and rejects.

Payloads are parsed once into Spark's VARIANT type (strict JSON: no single
quotes, no NaN tokens; of a repeated key the last value counts). A feature value is valid when it is a
finite JSON number or a string holding a finite decimal number. Everything
stays inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.config import DEFAULT_LOCATION, FEATURES, REQUEST_DEFAULTS
from smogline.functions.numbers import parse_decimal, strip_space
from smogline.sources.tables import spread


# Texts and numbers of any length; deeper nesting than this could exhaust a task's stack.
_STRICT_JSON = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": "2000",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A payload of at most this many characters nests less than half as deep.
_SHORT = 1000


def _json(text: Column) -> Column:
    """The first JSON value of a text as VARIANT, or NULL when it has none."""
    return F.from_json(text, "variant", _STRICT_JSON)


def _path(key: str) -> str:
    return f"$[0]['{key}']"


def _value(key: str, may_be_deep: Column) -> Column:
    """The value of a key as VARIANT, read from the whole by path so that unknown keys are never copied.

    An array or object is no valid value of any key. In a payload long enough to
    nest deeply it is replaced by an empty one, since copying it could exhaust the stack.
    """
    path = _path(key)
    holds_values = [F.try_variant_get("_w", path, kind).isNotNull() for kind in ("array<double>", "map<string,double>")]
    return F.when(may_be_deep & (holds_values[0] | holds_values[1]), F.parse_json(F.lit("[]"))).otherwise(F.expr(f"variant_get(_w, \"{path}\")"))


def parse_payloads(requests: DataFrame) -> DataFrame:
    """Add is_object, per-feature state columns, the eight valid values and location.

    For each feature: ``<f>_present`` (key present), ``<f>`` (valid value or NULL).
    Text that starts with '{', ends with '}' and is one JSON value is an object.
    The parser stops after the first value, so the text is read as the first
    element of an array whose second and last element must be an end mark, a digest
    of the text, which no text can hold itself.
    A feature value is read through its text form: a JSON number prints as a
    decimal number and a JSON string as its content, while booleans, arrays,
    objects, NaN and infinities print as text that is not a finite decimal
    number, so one pattern check decides validity. The work is split into
    narrow projection layers so that each generated expression stays small.
    """
    text = strip_space(F.col("payload"))
    shaped = text.startswith("{") & text.endswith("}")
    keys = [*FEATURES, "location"]
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    step = requests.withColumn("_w", F.when(shaped, _json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))))
    alone = (F.try_variant_get("_w", "$[1]", "string") == F.md5(text)) & F.expr("variant_get(_w, '$[2]')").isNull()
    is_object = F.coalesce(alone, F.lit(False))
    step = step.withColumn("is_object", is_object).withColumn("_w", F.when(F.col("is_object"), F.col("_w")))
    step = step.withColumns({f"_r_{k}": _value(k, F.length(text) > _SHORT) for k in keys})
    typed = {f"_s_{f}": F.try_variant_get(F.col(f"_r_{f}"), "$", "string") for f in FEATURES}
    typed["location"] = F.when(
        F.schema_of_variant(F.col("_r_location")) == "STRING", F.try_variant_get(F.col("_r_location"), "$", "string")
    )
    step = step.withColumns(typed)
    valid = {}
    for f in FEATURES:
        valid[f"{f}_present"] = F.col(f"_r_{f}").isNotNull()
        valid[f] = parse_decimal(F.col(f"_s_{f}"))
    valid["location_present"] = F.col("_r_location").isNotNull()
    step = step.withColumns(valid)
    return step.drop("_w", *[f"_r_{k}" for k in keys], *[f"_s_{f}" for f in FEATURES])


def reject_reason(parsed: DataFrame) -> Column:
    """Human-readable reason a parsed request is refused, or NULL when it is accepted."""
    bad = [F.when(F.col(f"{f}_present") & F.col(f).isNull(), F.lit(f)) for f in FEATURES]
    bad_names = F.concat_ws(", ", *bad)
    text = strip_space(F.col("payload"))
    return (
        F.when(~F.col("is_object") & (text == ""), F.lit("payload is empty"))
        .when(~F.col("is_object") & _json(text).isNotNull(), F.lit("payload is JSON but not an object"))
        .when(~F.col("is_object"), F.lit("payload is not valid JSON"))
        .when(bad_names != "", F.concat(F.lit("invalid numeric value for: "), bad_names))
    )


def with_defaults(parsed: DataFrame) -> DataFrame:
    """Absent inputs take the constant defaults; location defaults when its key is absent."""
    cols = {f: F.when(F.col(f"{f}_present"), F.col(f)).otherwise(F.lit(REQUEST_DEFAULTS[f])) for f in FEATURES}
    cols["location"] = F.when(F.col("location_present"), F.col("location")).otherwise(F.lit(DEFAULT_LOCATION))
    return parsed.withColumns(cols)


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Parse, add ``error`` (NULL when accepted) and apply defaults; no rows are dropped."""
    parsed = parse_payloads(requests)
    return with_defaults(parsed.withColumn("error", reject_reason(parsed)))


def distinct_parsed_requests(requests: DataFrame) -> DataFrame:
    """One parsed row per request_id.

    Parsing runs before the de-duplicating aggregate, whose partial (map-side)
    step collapses re-delivered copies inside each task, even for a request id
    holding a large share of all rows. The aggregate also keeps later filters on
    ``error`` from being pushed back into the parse expressions.
    """
    return parsed_requests(spread(requests)).dropDuplicates(["request_id"])
