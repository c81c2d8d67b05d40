"""Captions: which contents need one, asking a model once per content, and reading the caption history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from pixledger.functions import messages
from pixledger.functions.text import words
from pixledger.functions.times import instant, utc_month
from pixledger.operators.ordered import RangeBuckets, add_sequence_numbers
from pixledger.operators.skew import get_max_row_per_key, salted_join
from pixledger.schemas import CAPTIONS
from pixledger.sources.services import Service

PAGE_SIZE = 5

# Of a content's captions, the greatest by these columns is the latest.
RECENCY_ORDER = ("create_ts", "caption_conf_id", "caption")


@dataclass(frozen=True)
class CaptionConf:
    """A model and the prompt to give it."""

    id: int
    model: str
    prompt: str


def current_selection(selection: DataFrame) -> DataFrame:
    """The id of the configuration selected last; no row if none ever was."""
    return selection.orderBy(desc("selection_ts")).limit(1).select("caption_conf_id")


def current_caption_conf(conf: DataFrame, selection: DataFrame) -> DataFrame:
    """The configuration in force; no row if none is selected or the selected one no longer exists."""
    return conf.filter(col("id") == current_selection(selection).scalar())


def latest_caption(
    captions: DataFrame, *others: Column, per_timestamp: bool = False
) -> DataFrame:
    """The newest caption row of each hash, or one per hash and moment, with any further aggregates of its rows."""
    if per_timestamp:
        return get_max_row_per_key(
            captions, ["hash", RECENCY_ORDER[0]], RECENCY_ORDER[1:], *others
        )
    return get_max_row_per_key(captions, ["hash"], RECENCY_ORDER, *others)


def caption_versions(captions: DataFrame) -> DataFrame:
    """Each content's captions numbered from the oldest, with the time at which the next one superseded them."""
    stretches = RangeBuckets(captions, ["hash"], "create_ts")
    return add_sequence_numbers(
        latest_caption(captions, per_timestamp=True), "hash", "create_ts", stretches
    ).select(
        "hash",
        "create_ts",
        "caption",
        "caption_conf_id",
        col("position").alias("version"),
        col("next_time").alias("superseded_ts"),
    )


def _select_representative_files(metadata: DataFrame, *columns: str) -> DataFrame:
    """Per hash, the greatest path that has a preview, further columns of that file, and the number of `candidates`."""
    candidates = metadata.filter(col("preview").isNotNull())
    return get_max_row_per_key(
        candidates, ["hash"], ["abs_filename", *columns], count("*").alias("candidates")
    )


def find_uncaptioned(
    metadata: DataFrame, captions: DataFrame, *columns: str
) -> DataFrame:
    """The path that represents each hash without a caption from any configuration, and further columns of it."""
    return _select_representative_files(metadata, *columns).join(
        captions.select("hash").distinct(), "hash", "left_anti"
    )


def caption_backlog(metadata: DataFrame, captions: DataFrame) -> DataFrame:
    """One row per uncaptioned content, with the preview and path of the file that represents it."""
    return find_uncaptioned(metadata, captions, "preview").select(
        "hash", "preview", "abs_filename"
    )


def caption_backlog_page(
    metadata: DataFrame, captions: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """The smallest hashes of the backlog. `has_more_pages` is set once a page's worth of files, not hashes, waits."""
    first = find_uncaptioned(metadata, captions).orderBy("hash").limit(page_size)
    # A page that is not full holds the whole backlog, so its own candidates decide the flag.
    page = first.agg(
        collect_list(struct("hash", "abs_filename")).alias("page"),
        (F.sum("candidates") >= page_size).alias("has_more_pages"),
    ).select(inline("page"), "has_more_pages")
    shown = broadcast(page).join(
        metadata.select("abs_filename", "preview"), "abs_filename"
    )
    return shown.select("hash", "preview", "abs_filename", "has_more_pages")


def recaption_backlog(
    metadata: DataFrame, captions: DataFrame, selection: DataFrame
) -> DataFrame:
    """Contents with a preview whose captions all come from other configurations than the selected one."""
    marked = captions.withColumn(
        "is_current", col("caption_conf_id") == current_selection(selection).scalar()
    )
    outdated = get_max_row_per_key(
        marked, ["hash"], RECENCY_ORDER[:2], bool_or("is_current").alias("is_current")
    )
    outdated = outdated.filter(~col("is_current"))
    backlog = outdated.join(_select_representative_files(metadata, "preview"), "hash")
    return backlog.select(
        "hash",
        "abs_filename",
        "preview",
        col("caption_conf_id").alias("last_conf_id"),
        col("create_ts").alias("last_caption_ts"),
    )


def build_caption_requests(backlog: DataFrame, conf: CaptionConf) -> DataFrame:
    """The questions for a model, with the hash as subject. The backlog must hold the previews' bytes."""
    return backlog.select(
        col("hash").alias("subject"),
        lit(conf.id).cast("long").alias("caption_conf_id"),
        messages.build_caption_request(conf.model, conf.prompt, col("preview")).alias(
            "request"
        ),
    )


def generate_captions(
    backlog: DataFrame, conf: CaptionConf, model: Service
) -> DataFrame:
    """Show each preview to the model, giving (subject, caption_conf_id, status, body) with the hash as subject.

    Every action asks again, so store the result.
    """
    return model(build_caption_requests(backlog, conf))


def decode_captions(answers: DataFrame, backlog: DataFrame) -> DataFrame:
    """The answers about hashes of the backlog, with their representative path, `outcome` and `caption`."""
    return (
        answers.withColumnRenamed("subject", "hash")
        .join(backlog.select("hash", "abs_filename"), "hash")
        .select("*", messages.parse_caption_response(col("status"), col("body")))
    )


def build_caption_rows(generated: DataFrame, run_time: datetime) -> DataFrame:
    """The caption table's rows for usable answers."""
    return generated.withColumn("create_ts", instant(run_time)).select(CAPTIONS.columns)


def append_captions(
    captions: DataFrame, generated: DataFrame, run_time: datetime
) -> DataFrame:
    """The caption table with this run's captions. Earlier versions stay."""
    return captions.unionByName(build_caption_rows(generated, run_time))


def set_log_caption_timestamps(
    log: DataFrame, generated: DataFrame, run_time: datetime
) -> DataFrame:
    """Stamp the log row of the one path whose preview was captioned. See `backfill_caption_stamps` for its copies."""
    stamps = generated.select("abs_filename", instant(run_time).alias("stamp"))
    return (
        log.join(stamps, "abs_filename", "left")
        .withColumn("caption_add_ts", coalesce("stamp", "caption_add_ts"))
        .select(log.columns)
    )


def backfill_caption_stamps(
    log: DataFrame, metadata: DataFrame, captions: DataFrame
) -> DataFrame:
    """The log with a stamp on every copy of a captioned picture, and `backfilled` set where one was added.

    A copy counts as captioned from its content's first caption on, but not from before it entered the catalog.
    """
    first = captions.groupBy("hash").agg(F.min("create_ts").alias("first_caption_ts"))
    by_path = salted_join(
        metadata.select("abs_filename", "hash"),
        first,
        ["hash"],
        spread_by=["abs_filename"],
    )
    backfilled = col("caption_add_ts").isNull() & col("first_caption_ts").isNotNull()
    stamp = when(backfilled, greatest("tree_add_ts", "first_caption_ts")).otherwise(
        col("caption_add_ts")
    )
    return (
        log.join(by_path.drop("hash"), "abs_filename", "left")
        .withColumns({"backfilled": backfilled, "caption_add_ts": stamp})
        .select(*log.columns, "backfilled")
    )


def caption_conf_audit(
    captions: DataFrame, selection: DataFrame, conf: DataFrame
) -> DataFrame:
    """Count captions by the configuration that was selected when they were made and the one that they record.

    The selection in force is looked up by month and then by time, which keeps the join an equi join.
    """
    until = lead("selection_ts").over(Window.orderBy("selection_ts"))
    months = sequence(
        utc_month("since"),
        utc_month(coalesce("until", "since")),
        expr("INTERVAL 1 MONTH"),
    )
    periods = (
        selection.select("caption_conf_id", "selection_ts", until)
        .toDF("selected_conf_id", "since", "until")
        .withColumn("month", explode(months))
        .groupBy("month")
        .agg(
            collect_list(struct("selected_conf_id", "since", "until")).alias("periods")
        )
    )
    last_month = selection.select(utc_month(F.max("selection_ts"))).scalar()
    dated = captions.withColumn("month", least(utc_month("create_ts"), last_month))

    made = col("create_ts")
    in_force = F.filter(
        "periods",
        lambda p: (p["since"] <= made) & (p["until"].isNull() | (made < p["until"])),
    )
    return (
        salted_join(dated, periods, ["month"], "left", spread_by=["hash", "create_ts"])
        .groupBy(
            get(in_force, 0)["selected_conf_id"].alias("selected_conf_id"),
            "caption_conf_id",
        )
        .agg(
            count("*").alias("captions"),
            count_distinct("hash").alias("hashes"),
            F.min(made).alias("first_ts"),
            F.max(made).alias("last_ts"),
        )
        .join(
            conf.select(col("id").alias("caption_conf_id"), "model"),
            "caption_conf_id",
            "left",
        )
        .select(
            "selected_conf_id",
            "caption_conf_id",
            "model",
            "captions",
            "hashes",
            "first_ts",
            "last_ts",
        )
    )


def compare_caption_models(captions: DataFrame, conf: DataFrame) -> DataFrame:
    """Per pair of configurations, how far their newest captions of the same contents agree, and how wordy they are.

    Agreement is the share of two captions' distinct words that both have, or 1 if neither has any. Each content is
    first reduced to one caption per configuration, so its pairs depend on those few and not on its history.
    """
    newest = get_max_row_per_key(
        captions, ["hash", "caption_conf_id"], ["create_ts", "caption"]
    )
    worded = newest.select("hash", "caption_conf_id", array_distinct(words("caption")))
    one, other = (worded.toDF("hash", f"conf_{side}", f"words_{side}") for side in "ab")
    shared = size(array_intersect("words_a", "words_b"))
    agreement = coalesce(
        try_divide(shared, size("words_a") + size("words_b") - shared), lit(1.0)
    )
    pairs = one.join(other, "hash").filter(col("conf_a") < col("conf_b"))
    figures = pairs.groupBy("conf_a", "conf_b").agg(
        count("*").alias("hashes"),
        avg(agreement).alias("mean_agreement"),
        *(avg(size(f"words_{side}")).alias(f"mean_words_{side}") for side in "ab"),
    )
    named = figures
    for side in "ab":
        named = named.join(
            conf.select("id", "model").toDF(f"conf_{side}", f"model_{side}"),
            f"conf_{side}",
            "left",
        )
    return named.select("conf_a", "conf_b", "model_a", "model_b", *figures.columns[2:])
