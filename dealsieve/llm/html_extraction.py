"""Extract the main text of web pages using wrapper induction.

Pages are parsed map-side, so only their compressed trees and texts are shuffled. Each host's pages are hashed into
cohorts of bounded size, which spreads a large host over many tasks. Each cohort induces its own template from all
its pages. A layout may be too rare to repeat within one cohort, so for large hosts, text hashes are first counted
across all pages and each cohort receives the host-wide constant texts that occur in it.
"""

import json
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from dealsieve.llm.batches import with_text_columns
from dealsieve.llm.dom import Block, Node, Page, parse_page
from dealsieve.llm.groups import salted_join
from dealsieve.llm.wrapper import (
    CONSTANT_SHARE,
    MIN_PAGES,
    SiteTemplate,
    page_signature,
)
from dealsieve.operators.joins import Lookup
from dealsieve.session import checkpoint

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)
SIGNATURE_SCHEMA = "digest binary, containers array<bigint>, texts array<struct<container: bigint, key: bigint>>"
EXTRACTED_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)

# Cohorts are processed in chunks of about this many compressed bytes, in case pages are huge or duplicated.
COHORT_BYTES = 2**23


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Extract each page's article, returning one row per input row: `page_id`, `url`, `text` and `n_chars`.

    Removes scripts, styles and markup, along with any menus, headers, footers, sidebars, notices, ads, forms and
    comments identified by the markup. Aligning a host's pages removes unlabeled boilerplate: constant texts,
    link-heavy slots, and slots outside the container with most of the variable content. Character references are
    decoded, and whitespace within and between blocks is collapsed to a single space.

    Null or empty `html` yields empty text. Pages with no host, or alone on their host, rely on their own markup.
    Duplicate pages do not make an article count as constant. Ids may be null or duplicated; other columns are ignored.
    """
    host = lower(regexp_extract(coalesce("url", lit("")), HOST_PATTERN, 1)).alias(
        "host"
    )
    rows = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        host,
        col("html").alias("text"),
    )
    cohort_counts = rows.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("n_cohorts")
    )
    large_hosts = Lookup.of(cohort_counts.filter("n_cohorts > 1"))
    hashed = large_hosts.attach(
        rows.withColumn("draw", xxhash64("page_id", "url", "text")), "host"
    )
    with_cohorts = hashed.withColumn(
        "cohort", pmod("draw", coalesce("n_cohorts", lit(1)))
    )
    constants = _host_constants(with_cohorts.filter("n_cohorts > 1 and host != ''"))
    parsed = with_text_columns(
        with_cohorts,
        "page binary",
        lambda html_batch: [list(map(_parse_and_serialize, html_batch.to_pylist()))],
    )
    combined = parsed.drop("text", "n_cohorts").unionByName(
        constants, allowMissingColumns=True
    )
    # Each cohort's constants row has a null `draw`, so it sorts before the pages.
    sorted_rows = combined.repartition("host", "cohort").sortWithinPartitions(
        "host", "cohort", "draw"
    )
    extracted = sorted_rows.mapInArrow(
        _extract_batches, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _host_constants(pages: DataFrame) -> DataFrame:
    """Return the host-wide `constants` (`key` and `n_pages`) that occur in each `host` and `cohort`.

    Pages are parsed separately for this step to avoid storing a second copy of their text.
    """

    def compute_signatures(html_batch: pa.Array) -> list:
        return list(
            zip(
                *(page_signature(parse_page(html)) for html in html_batch.to_pylist()),
                strict=True
            )
        )

    signatures = checkpoint(
        with_text_columns(
            pages.select("host", "cohort", "text"), SIGNATURE_SCHEMA, compute_signatures
        ).drop("text")
    )
    representative = F.min(struct("containers", "texts")).alias("page")
    distinct_pages = (
        signatures.groupBy("host", "digest")
        .agg(representative)
        .select("host", "page.*")
    )
    id_cols = {
        "container": xxhash64("host", "container"),
        "text_id": xxhash64("host", "key"),
    }
    containers = distinct_pages.select("host", explode("containers").alias("container"))
    container_totals = containers.groupBy(id_cols["container"].alias("container")).agg(
        count("*").alias("total")
    )
    by_text = (
        distinct_pages.select("host", inline("texts"))
        .withColumns(id_cols)
        .groupBy("container", "text_id")
    )
    repeated_texts = by_text.agg(count("*").alias("n_pages")).filter(
        col("n_pages") >= MIN_PAGES
    )
    with_totals = salted_join(repeated_texts, container_totals, "container", "text_id")
    constants = Lookup.of(
        with_totals.filter(col("n_pages") >= CONSTANT_SHARE * col("total"))[
            "text_id", "n_pages"
        ]
    )
    cohort_texts = constants.attach(
        signatures.select("host", "cohort", inline("texts")).withColumns(id_cols),
        "text_id",
    )
    by_cohort = cohort_texts.filter("n_pages is not null").groupBy("host", "cohort")
    return by_cohort.agg(collect_set(struct("key", "n_pages")).alias("constants"))


def _parse_and_serialize(html: str) -> bytes:
    return zlib.compress(
        json.dumps(parse_page(html), ensure_ascii=False).encode(), level=1
    )


def _deserialize_page(serialized: bytes) -> Page:
    nodes, blocks = json.loads(zlib.decompress(serialized))
    return Page(tuple(map(Node._make, nodes)), tuple(map(Block._make, blocks)))


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, constants in _iter_cohorts(
        chain.from_iterable(batch.to_pylist() for batch in batches)
    ):
        pages = [_deserialize_page(row["page"]) for row in rows]
        sites = [pages] if rows[0]["host"] else [[page] for page in pages]
        texts = [
            text
            for site in sites
            for text in SiteTemplate(site, constants).main_texts()
        ]
        yield pa.record_batch(
            [[row["page_id"] for row in rows], [row["url"] for row in rows], texts],
            schema=EXTRACTED_SCHEMA,
        )


def _iter_cohorts(rows: Iterator[dict]) -> Iterator[tuple[list[dict], dict[int, int]]]:
    for _, cohort_rows in groupby(rows, itemgetter("host", "cohort")):
        chunk, n_bytes, constants = [], 0, {}
        for row in cohort_rows:
            if row["page"] is None:
                constants = {text["key"]: text["n_pages"] for text in row["constants"]}
                continue
            if n_bytes > COHORT_BYTES:
                yield chunk, constants
                chunk, n_bytes = [], 0
            chunk.append(row)
            n_bytes += len(row["page"])
        yield chunk, constants
