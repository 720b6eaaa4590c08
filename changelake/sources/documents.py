"""User documents inside saved API response bodies.

A body is JSON text: usually an envelope ``{"results": [doc, ...], "info": ...}``,
sometimes a bare array of documents, an error object, cut-off text or NULL.
Bodies are parsed once into Spark's VARIANT type, which tells a missing key
from a key holding JSON null and keeps JSON strings exactly, while numbers
render as their decimal text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.columns import street_address
from changelake.schemas import (
    REQUIRED_DOC_PATHS,
    STREET_NAME_PATH,
    STREET_NUMBER_PATH,
    USER_COLUMNS,
    USER_DOC_PATHS,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body: Column | str) -> Column:
    """A body as VARIANT; NULL when it is NULL or not one valid JSON value.

    The parser stops after the first value, so the body is read as the only element of an
    array. A repeated key is valid JSON, of which the last value counts; Spark accepts that
    only by a setting of the session, which is made here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    array = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit("]"))), "$", "array<variant>")
    single = F.transform(F.array(array), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0))))
    return F.get(single, F.lit(0))


def results_array(body_variant: Column, field: str = "results") -> Column:
    """The ``field`` array of an envelope object, else NULL."""
    return F.try_variant_get(body_variant, f"$.{field}", "array<variant>")


def top_level_array(body_variant: Column) -> Column:
    """The body itself when it is a JSON array, else NULL."""
    return F.try_variant_get(body_variant, "$", "array<variant>")


def body_kind(body: Column | str, field: str = "results") -> Column:
    """Shape of a body: ``null``, ``malformed``, ``array``, ``envelope`` or ``other``."""
    v = parse_body(body)
    return (F.when(_col(body).isNull(), F.lit("null"))
            .when(v.isNull(), F.lit("malformed"))
            .when(top_level_array(v).isNotNull(), F.lit("array"))
            .when(results_array(v, field).isNotNull(), F.lit("envelope"))
            .otherwise(F.lit("other")))


def doc_text(doc: Column, path: str) -> Column:
    """Value at ``path`` as text: strings unchanged, numbers as decimal text, null as NULL."""
    return F.try_variant_get(doc, f"$.{path}", "string")


def path_missing(doc: Column, path: str) -> Column:
    """True when ``path`` is absent from the document (a JSON null counts as present)."""
    return F.try_variant_get(doc, f"$.{path}", "variant").isNull()


def missing_paths(doc: Column, paths: Sequence[str] = REQUIRED_DOC_PATHS) -> Column:
    """The required paths a document lacks, in the order given (empty when complete)."""
    flags = F.array(*(F.when(path_missing(doc, p), F.lit(p)) for p in paths))
    return F.filter(flags, lambda x: x.isNotNull())


def user_columns_from_variant(doc: Column) -> list[Column]:
    """The 21 users columns of a VARIANT document, in table order."""
    out = []
    for name in USER_COLUMNS:
        if name == "street":
            out.append(street_address(doc_text(doc, STREET_NUMBER_PATH),
                                      doc_text(doc, STREET_NAME_PATH)).alias("street"))
        else:
            out.append(doc_text(doc, USER_DOC_PATHS[name]).alias(name))
    return out


def envelope_documents(df: DataFrame, body: str = "body", keep: Sequence[str] = (),
                       field: str = "results") -> DataFrame:
    """One row per element of each body's ``field`` array: ``keep``, position, doc.

    Bodies that are NULL, malformed, bare arrays or objects without the array
    give no rows.
    """
    docs = results_array(parse_body(body), field)
    return df.select(*keep, F.posexplode(docs).alias("position", "doc"))


def array_documents(df: DataFrame, body: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of each body that is a top-level JSON array."""
    docs = top_level_array(parse_body(body))
    return df.select(*keep, F.posexplode(docs).alias("position", "doc"))


def flatten_variant_documents(docs: DataFrame, keep: Sequence[str] = (),
                              doc: str = "doc") -> DataFrame:
    """Flatten VARIANT documents to ``keep`` columns plus the users columns."""
    return docs.select(*keep, *user_columns_from_variant(F.col(doc)))


def _read_bodies(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("body")))


def _strict_check(docs: DataFrame, bodies: DataFrame) -> None:
    bad = bodies.where(parse_body("body").isNull()).select("source_file").limit(1).collect()
    if bad:
        raise ValueError(f"malformed JSON in {bad[0][0]}")
    missing = (docs.select("source_file", "position", missing_paths(F.col("doc")).alias("m"))
               .where(F.size("m") > 0).limit(1).collect())
    if missing:
        r = missing[0]
        raise ValueError(f"document {r[1]} of {r[0]} lacks {', '.join(r[2])}")


def read_envelopes(spark: SparkSession, path: str, field: str = "results",
                   strict: bool = True) -> DataFrame:
    """Read saved responses (one JSON body per file) and flatten their envelope documents.

    In strict mode a malformed body or a document lacking a required path
    fails the read before anything is returned, as a load should refuse it.
    """
    bodies = _read_bodies(spark, path)
    docs = envelope_documents(bodies, keep=["source_file"], field=field)
    if strict:
        _strict_check(docs, bodies)
    return flatten_variant_documents(docs, keep=["source_file", "position"])


def read_json_array(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read files holding a bare JSON array of documents and flatten each element."""
    bodies = _read_bodies(spark, path)
    docs = array_documents(bodies, keep=["source_file"])
    if strict:
        _strict_check(docs, bodies)
    return flatten_variant_documents(docs, keep=["source_file", "position"])
