"""Remove boilerplate lines whose templates recur across documents, using only Spark SQL.

Parsing follows He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree" (2017), but
uses frequency counts so that the result is independent of line order. Each line is routed to a leaf
by its token count and then by its leading tokens. If many different leading tokens precede the same
*tail* (the rest of the line), they are treated as variable and the line is routed to a wildcard
branch instead. Within a leaf, a line's frequent fields form its template and the rest are variable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up

WILDCARD = "<*>"
# Maximum fields per line. A field is one token, or several in lines that would exceed this limit.
FIELDS_PER_LINE = 16
# Minimum constant tokens for a tail to identify a leaf. Shorter tails can match by chance.
MIN_TAIL_TOKENS = 5

# Matches from the start of a token to the first marker of a number, email address or URL.
_VARIABLE_TOKEN_PATTERN = r"\S*?(?:[\p{Nd}@]|://)"


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.6,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_documents`` distinct texts.

    Email addresses, URLs and tokens containing a digit are masked as variable up front. If a line
    has no other tokens, as in a script without spaces, only its digits are masked, or nothing if it
    has no letters. Other fields may vary as long as the fraction ``similarity`` of the fields after
    the leading tokens is constant. The leading tokens may vary only if nothing else does. With
    ``keep_first``, each template is retained in the text with the smallest ``doc_id``, so that it
    is not lost from the corpus. Null IDs sort last, and ties are broken by a hash of the text.

    Every row is returned with ``text`` replaced and with ``n_lines`` and ``n_dropped`` added,
    overwriting any columns with those names. Blank lines are preserved, and null text stays null
    with zero lines. Identical texts, including duplicate rows, count once and get the same result,
    so a mirrored page is not mistaken for boilerplate. Texts are never truncated, and empty input
    yields empty output.
    """
    if min_documents < 2 or leading_tokens < 0 or not 0 < similarity <= 1:
        raise ValueError(
            "need min_documents >= 2, leading_tokens >= 0 and 0 < similarity <= 1"
        )
    lines = materialize(_parse_lines(docs, leading_tokens), "parsed-lines")
    lines = materialize(
        _filter_frequent_leaves(lines, min_documents)
        .groupBy("text_key", "line_no", "leaf", "fields")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("shape", xxhash64("leaf", "fields")),
        "busy-lines",
    )
    templates = materialize(
        _infer_templates(lines, min_documents, similarity), "general-templates"
    )
    lines = look_up(lines, templates, ["shape"], "left").select(
        "text_key", "line_no", "doc_id", coalesce("template", "shape").alias("template")
    )
    recurring = materialize(
        _filter_recurring_lines(lines, min_documents), "recurring-templates"
    )
    dropped = look_up(lines, recurring, ["template"])
    if keep_first:
        dropped = dropped.where("text_key != first_text")
    return _remove_lines(
        docs, materialize(dropped.select("text_key", "line_no"), "dropped-lines")
    )


def _split_lines(text: Column) -> Column:
    return split(text.cast("string"), "\n")


def _text_key(text: Column) -> Column:
    return xxhash64(text.cast("string")).alias("text_key")


def _mask_variable_tokens(line: Column) -> Column:
    """Replace numbers, email addresses and URLs with wildcards.

    If the line has no other tokens, mask only its digits, or nothing if it has no letters.
    """
    has_variable = line.rlike(r"\p{Nd}") | line.contains("@") | line.contains("://")
    has_constant = line.rlike(rf"(?<!\S)(?!{_VARIABLE_TOKEN_PATTERN})\S")
    return (
        when(~has_variable, line)
        .when(
            has_constant,
            regexp_replace(line, rf"(?<!\S){_VARIABLE_TOKEN_PATTERN}\S*+", WILDCARD),
        )
        .when(line.rlike(r"\p{L}"), regexp_replace(line, r"\p{Nd}+", WILDCARD))
        .otherwise(line)
    )


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Parse each non-blank line into ``leaf``, ``fields`` and ``tail`` hashes."""
    text, line = col("text"), col("line")
    lines = docs.select(
        "doc_id",
        _text_key(text),
        posexplode(_split_lines(text)).alias("line_no", "line"),
    )
    normalized = regexp_replace(_mask_variable_tokens(line), r"[\t-\r]", " ")
    tokenized = lines.withColumn("tokens", array_remove(split(normalized, " "), ""))
    n_tokens = size("tokens")
    field_width = ceil((n_tokens - leading_tokens) / FIELDS_PER_LINE).cast("int")
    fields = transform(
        sequence(lit(leading_tokens + 1), n_tokens, field_width),
        lambda start: F.hash(F.slice("tokens", start, field_width)),
    )
    constant_tokens = array_remove(
        F.slice("tokens", leading_tokens + 1, n_tokens), WILDCARD
    )
    parsed = tokenized.where(line.rlike(r"\S")).select(
        "doc_id",
        "text_key",
        "line_no",
        xxhash64(n_tokens, F.slice("tokens", 1, leading_tokens)).alias("leaf"),
        when(n_tokens > leading_tokens, fields).otherwise(array()).alias("fields"),
        (size(constant_tokens) < MIN_TAIL_TOKENS).alias("short"),
    )
    # Hash a short tail together with its leaf so it cannot match lines with other leading tokens.
    tail = xxhash64("fields", when(col("short"), col("leaf")))
    return parsed.withColumn("tail", tail).drop("short")


def _filter_frequent_leaves(lines: DataFrame, min_count: int) -> DataFrame:
    """Keep lines whose ``leaf`` is frequent enough to contain a recurring template.

    Lines on a wildcard branch use their tail as the leaf.
    """

    def find_frequent_keys(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).count().where(col("count") >= min_count).select(key)

    tails = materialize(
        find_frequent_keys(lines.select("tail", "leaf").distinct(), "tail"),
        "shared-tails",
    )
    leaves = materialize(find_frequent_keys(lines, "leaf").union(tails), "busy-leaves")
    routed = look_up(
        lines, tails.selectExpr("tail", "tail AS wildcard_leaf"), ["tail"], "left"
    )
    routed = routed.withColumn("leaf", coalesce("wildcard_leaf", "leaf"))
    leaf_keys = lines.select(explode(array("leaf", "tail")).alias("leaf"))
    return look_up(
        routed.drop("tail", "wildcard_leaf"), leaves, ["leaf"], "left_semi", leaf_keys
    )


def _infer_templates(
    lines: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """Infer a ``template`` for each ``shape`` that shares enough fields with others in its leaf.

    The reference support is the lowest support among the fields a line needs to reach
    ``similarity``. A field with at most half of that support is variable even if its value recurs,
    such as the name of a prolific author.
    """
    field_keys = ["leaf", "position", "field"]
    shapes = lines.groupBy("shape", "leaf", "fields").count()
    similarity_decimal = lit(similarity).cast("decimal(7, 6)")
    fields = shapes.select(
        "shape",
        "leaf",
        "count",
        ceil(size("fields") * similarity_decimal).cast("int").alias("needed"),
        posexplode("fields").alias("position", "field"),
    )
    support = fields.groupBy(field_keys).agg(F.sum("count").alias("support"))
    support = materialize(
        support.where(col("support") >= min_documents), "common-fields"
    )
    ranked_fields = sort_array(
        collect_list(struct("support", "position", "field")), False
    )
    reference_support = element_at("common", col("needed"))["support"]
    constant_fields = transform(
        F.filter("common", lambda field: field["support"] * 2 > reference_support),
        lambda field: field.dropFields("support"),
    )
    return (
        look_up(fields, support, field_keys)
        .groupBy("shape", "leaf", "needed")
        .agg(ranked_fields.alias("common"))
        .where(size("common") >= col("needed"))
        .select(
            "shape", xxhash64("leaf", sort_array(constant_fields)).alias("template")
        )
    )


def _filter_recurring_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    occurrences = lines.groupBy("template", "text_key").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_key = F.min(struct(isnull("doc_id"), "doc_id", "text_key"))["text_key"]
    counts = occurrences.groupBy("template").agg(
        count("*").alias("texts"), first_key.alias("first_text")
    )
    return counts.where(col("texts") >= min_documents).drop("texts")


def _remove_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    dropped_by_text = dropped.groupBy("text_key").agg(
        collect_list("line_no").alias("dropped")
    )
    # Wrap the caller's columns in a struct to avoid name collisions with the ones used here.
    wrapped = docs.select(struct("*").alias("doc"), _text_key(col("text")))
    joined = look_up(
        wrapped, dropped_by_text, ["text_key"], "left", size=dropped.count()
    )

    def build_result(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        cleaned_text = array_join(
            transform(kept_indices, lambda i: get(lines, i)), "\n"
        )
        return struct(
            when(isnull("dropped"), col("doc.text"))
            .otherwise(cleaned_text)
            .alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        )

    # The lambda and generator ensure each text is split only once, whatever filters callers add.
    results = inline(transform(array(_split_lines(col("doc.text"))), build_result))
    columns = {name.lower(): col("doc")[name].alias(name) for name in docs.columns}
    columns |= {name: col(name) for name in ("text", "n_lines", "n_dropped")}
    return joined.select("doc", results).select(*columns.values())
