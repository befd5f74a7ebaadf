"""Main-text extraction from web pages using wrappers (page templates) inferred from all pages of each host.

Pages are scanned twice and are never shuffled as long as the wrappers are small enough to broadcast. Each task first
merges pages with the same form (page structure). The forms are then aligned in many groups per host, and only the
per-group wrappers are merged in a single task. A host whose forms do not fit one wrapper gets several, which takes
one more scan of its pages to assign each to a wrapper.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, wrappers
from tillhouse.llm.article_slots import MIN_TEMPLATE_PAGES, find_article_blocks
from tillhouse.llm.html_tokens import tokenize
from tillhouse.operators.joins import balanced_join
from tillhouse.sources.scratch import stored, working_tables

_BATCH_BYTES = 1 << 22
_GROUPS_PER_HOST = 1024
_WRAPPERS_PER_BATCH = 1000
# A form is merged into a wrapper only if the result has at most _MAX_WRAPPER_SIZE nodes, or if the two are so similar
# that the result is at most _MAX_MERGE_GROWTH times the size of the smaller. Otherwise it goes to another wrapper.
_MAX_WRAPPER_SIZE = 2000
_MAX_MERGE_GROWTH = 1.25
# Number of most recently used wrappers to try before creating a new wrapper for a form.
_MAX_OPEN_WRAPPERS = 16


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Strip boilerplate from each (`page_id`, `url`, `html`) row, returning `page_id`, `url` and the article `text`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    page order. If `host_wrappers` is omitted, it is inferred from `pages`. Each page is aligned with the wrapper that
    contains its form, falling back to the host's main wrapper if the form is unseen or its wrapper has too few pages to
    identify a template. Content missing from the wrapper is classified from the page alone, so no page is truncated.

    Null or empty HTML produces empty text. Pages with a null or hostless `url` are treated as one host. There is no
    page length limit, duplicate rows are preserved, and other columns are ignored. Empty input produces empty output.
    """
    host_wrappers = infer_wrappers(pages) if host_wrappers is None else host_wrappers
    host_pages = pages.select("page_id", "url", _host_column(), _html_column())
    joined = _with_wrappers(host_pages, host_wrappers)
    return joined.mapInArrow(
        _extract_articles,
        host_pages.select("page_id", "url", F.col("html").alias("text")).schema,
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Materialize a table mapping each (`host`, `form`) to its wrapper's ID (`holder`) and page count (`pages`).

    `wrapper` is set only on the row whose form is the wrapper's ID. Use `wrappers.decode` for a printable expression.
    """

    def merge_forms(df: DataFrame, *keys: str) -> DataFrame:
        sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, "form")
        schema = "host string, form long, wrapper binary, pages long, held array<long>"
        return sorted_df.mapInArrow(partial(_align_forms, keys=keys), schema)

    forms = pages.select(_host_column(), _html_column()).mapInArrow(
        _extract_forms, "host string, form long, wrapper binary"
    )
    with working_tables(pages.sparkSession, "wrapper-groups") as materialize:
        group_wrappers = materialize(
            merge_forms(
                forms.withColumn("group", F.col("form") % _GROUPS_PER_HOST),
                "host",
                "group",
            )
        )
        host_wrappers = materialize(
            merge_forms(group_wrappers.select("host", "form", "wrapper"), "host")
        )
        group_to_wrapper = host_wrappers.select(
            "host",
            F.col("form").alias("holder"),
            "pages",
            F.explode("held").alias("group"),
        )
        form_to_group = group_wrappers.select(
            "host", F.col("form").alias("group"), F.explode("held").alias("form")
        )
        form_to_wrapper = form_to_group.join(
            group_to_wrapper.hint("merge"), ["host", "group"]
        ).drop("group")
        encoded_wrappers = host_wrappers.select("host", "form", "wrapper").hint("merge")
        return stored(
            form_to_wrapper.join(encoded_wrappers, ["host", "form"], "left"), "wrappers"
        )


def _with_wrappers(pages: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    """Add the `wrapper` that each page should be aligned with, or null if its host has none."""
    left_join = partial(balanced_join, how="left", left_id=["page_id", "url"])
    wrapper_rows = host_wrappers.where(F.col("wrapper").isNotNull())
    has_enough_pages = F.col("pages") >= MIN_TEMPLATE_PAGES
    main_wrapper = F.max(F.struct("pages", "holder", "wrapper"))
    is_multi_template = F.count_if(has_enough_pages) > 1
    agg_exprs = [
        F.when(is_multi_template, main_wrapper["holder"]).alias("main"),
        F.when(~is_multi_template, main_wrapper["wrapper"]).alias("wrapper"),
    ]
    hosts = stored(wrapper_rows.groupBy("host").agg(*agg_exprs), "host-wrappers")
    joined = left_join(pages, hosts, ["host"])
    multi_template_hosts = hosts.where(F.col("main").isNotNull())
    if multi_template_hosts.isEmpty():
        return joined.drop("main")

    form_to_wrapper = stored(
        host_wrappers.where(has_enough_pages).join(
            multi_template_hosts, "host", "left_semi"
        ),
        "wrapper-routes",
    )
    unassigned = joined.where(F.col("main").isNotNull()).drop("wrapper")
    with_forms = unassigned.mapInArrow(
        _with_form_hashes, unassigned.withColumn("form", F.col("main")).schema
    )
    with_wrapper_ids = left_join(
        with_forms, form_to_wrapper.select("host", "form", "holder"), ["host", "form"]
    )
    wrapper_lookup = form_to_wrapper.select("host", "holder", "wrapper").dropna()
    assigned = left_join(
        with_wrapper_ids.withColumn("holder", F.coalesce("holder", "main")),
        wrapper_lookup,
        ["host", "holder"],
    )
    return (
        joined.where(F.col("main").isNull())
        .drop("main")
        .unionByName(assigned.drop("main", "form", "holder"))
    )


def _host_column() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.lower(F.coalesce(host, F.lit(""))).alias("host")


def _html_column() -> Column:
    return F.coalesce(F.col("html"), F.lit("")).alias("html")


def _to_wrapper_batch(
    patterns: dict[tuple[str, int], wrappers.Pattern],
) -> pa.RecordBatch:
    hosts, forms = zip(*patterns, strict=True)
    return pa.record_batch(
        {
            "host": hosts,
            "form": forms,
            "wrapper": list(map(wrappers.encode, patterns.values())),
        }
    )


def _form_hash(pattern: wrappers.Pattern) -> int:
    return zlib.crc32(wrappers.form_of(pattern).encode())


def _with_form_hashes(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "html", _BATCH_BYTES):
        form_hashes = [
            _form_hash(wrappers.build_page_pattern(tokenize(page))[0])
            for (page,) in arrays.iter_rows([batch], "html")
        ]
        yield batch.append_column("form", pa.array(form_hashes, pa.int64()))


def _extract_forms(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "html", _BATCH_BYTES):
        patterns = {}
        for host, page in arrays.iter_rows([batch], "host", "html"):
            pattern, _ = wrappers.build_page_pattern(tokenize(page))
            key = host, _form_hash(pattern)
            patterns[key] = (
                wrappers.aligned(patterns[key], pattern) if key in patterns else pattern
            )
        yield _to_wrapper_batch(patterns)


def _align_forms(
    batches: arrays.Batches, keys: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Merge forms into wrappers, grouped by `keys`. Each wrapper's ID is the first form ID in its `held` list."""

    def iter_wrappers() -> Iterator[tuple[str, list[int], wrappers.Pattern]]:
        for (host, *_), rows in groupby(
            arrays.iter_rows(batches, "form", "wrapper", *keys), lambda row: row[2:]
        ):
            forms = (
                (
                    form_id,
                    reduce(
                        wrappers.aligned, (wrappers.decode(row[1]) for row in form_rows)
                    ),
                )
                for form_id, form_rows in groupby(rows, itemgetter(0))
            )
            yield from (
                (host, form_ids, wrapper)
                for form_ids, wrapper in _merge_into_wrappers(forms)
            )

    wrapper_iter = iter_wrappers()
    while chunk := list(islice(wrapper_iter, _WRAPPERS_PER_BATCH)):
        batch = _to_wrapper_batch(
            {(host, form_ids[0]): wrapper for host, form_ids, wrapper in chunk}
        )
        batch = batch.append_column(
            "pages", pa.array([wrapper.pages for _, _, wrapper in chunk])
        )
        yield batch.append_column(
            "held", pa.array([form_ids for _, form_ids, _ in chunk])
        )


def _merge_into_wrappers(
    forms: Iterable[tuple[int, wrappers.Pattern]],
) -> Iterator[tuple[list[int], wrappers.Pattern]]:
    """Merge each form into exactly one wrapper, and yield each wrapper with the IDs of the forms it contains."""
    open_wrappers = []
    for form_id, form in forms:
        for index, (form_ids, wrapper) in enumerate(open_wrappers):
            merged = wrappers.aligned(wrapper, form)
            size = wrappers.size_of(merged)
            if size <= _MAX_WRAPPER_SIZE or size <= _MAX_MERGE_GROWTH * min(
                map(wrappers.size_of, (wrapper, form))
            ):
                del open_wrappers[index]
                break
        else:
            form_ids, merged = [], form
        form_ids.append(form_id)
        open_wrappers.insert(0, (form_ids, merged))
        if len(open_wrappers) > _MAX_OPEN_WRAPPERS:
            yield open_wrappers.pop()
    yield from open_wrappers


def _extract_articles(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "html", _BATCH_BYTES):
        decoded = {
            encoded: wrappers.decode(encoded)
            for encoded in batch["wrapper"].drop_null().unique().to_pylist()
        }
        articles = []
        for page, encoded in arrays.iter_rows([batch], "html", "wrapper"):
            pattern, blocks = wrappers.build_page_pattern(tokenize(page))
            aligned_pattern = (
                wrappers.aligned(decoded[encoded], pattern) if encoded else pattern
            )
            articles.append(
                "\n".join(
                    blocks[index] for index in find_article_blocks(aligned_pattern)
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(articles, batch["html"].type)
        )
