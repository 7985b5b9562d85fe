"""Extract the main text of web pages using per-host voting on the content's DOM path.

Each page scores its containers and votes for the normalized path of the highest-scoring one. A host's top paths are
then applied to all of its pages. This corrects pages where other content, such as a long thread of unmarked reader
comments, outscores a short article. Only the votes are shuffled.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    lower,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from castline.llm import frames, tasks
from castline.llm.html_containers import Container, Page, ElementKind
from castline.sources import storage

_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    output: str = "text",
    *,
    min_votes: int = 2,
    min_share: float = 0.2,
    max_broadcast_rows: int = frames.MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add a column with each page's main text, excluding menus, sidebars, notices, ads, forms, comments and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    (`<br>` also ends a block). A path qualifies with at least `min_votes` votes and `min_share` of its host's votes,
    so a host can have several layouts. Pages with no host or no qualifying path fall back to their highest-scoring
    container. Null or empty HTML yields an empty string. All rows, including duplicates, are preserved and take part
    in the vote. An existing `output` column is overwritten.
    """
    host_paths = storage.materialize(
        top_paths_by_host(pages, url, html, min_votes, min_share), "host-paths"
    )

    @arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for markups, paths in batches:
            for chunk in tasks.iter_chunk_slices(markups):
                rows = zip(markups[chunk].to_pylist(), paths[chunk].to_pylist())
                yield pa.array(
                    [extract_page_text(markup, keys or ()) for markup, keys in rows],
                    pa.string(),
                )

    keyed_pages = pages.select(
        struct("*").alias("page"),
        tasks.sanitize_text(html).alias("markup"),
        _host_key(url).alias("host"),
    )
    joined = frames.join_lookup(
        keyed_pages, host_paths, "host", "left", max_broadcast_rows
    )
    return joined.select(
        col("page").withField(output, extract("markup", "paths")).alias("page")
    ).select("page.*")


def top_paths_by_host(
    pages: DataFrame, url: str, html: str, min_votes: int, min_share: float
) -> DataFrame:
    """Return each hashed `host` with up to 1 / `min_share` hashed `paths`, sorted descending by votes, then hash."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    best_path = tasks.apply_to_text(
        pages.sparkSession, _best_container_keys, html, "long"
    )
    votes = pages.select(_host_key(url).alias("host"), best_path.alias("path"))
    # Pages without text have a null path, which count() skips. Filtering them out would parse the HTML twice.
    vote_counts = votes.groupBy("host", "path").agg(count("path").alias("votes"))
    vote_counts = storage.materialize(vote_counts, "votes")
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("total"))
    top_paths = frames.join_aggregates(
        vote_counts.filter(col("votes") >= min_votes), host_totals, "host"
    )
    top_paths = top_paths.filter(col("votes") >= min_share * col("total"))
    ranked = sort_array(collect_list(struct("votes", "path")), asc=False)
    return top_paths.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_page_text(markup: str, top_paths: Sequence[int] = ()) -> str:
    """Extract the text at the first matching path in `top_paths`, falling back to the highest-scoring container."""
    page = Page(markup)
    best = _best_container(page.containers)
    matches = next(
        filter(
            None, ([c for c in page.containers if c.key == key] for key in top_paths)
        ),
        None,
    )
    selected = _best_container(matches) if matches else best
    # An explicitly marked article takes precedence over a top path from one of the host's other layouts.
    if (
        best.part == ElementKind.ARTICLE
        and (selected.part != ElementKind.ARTICLE or not selected.chars)
        and best.has_title
    ):
        selected = best
    if not (matches or selected.score):
        return ""
    # An article may be split across sibling containers with the same CSS class.
    siblings = [
        c
        for c in page.containers
        if (c.key, c.parent) == (selected.key, selected.parent)
    ]
    return page.text_of(siblings if "." in selected.step else [selected])


def _best_container(containers: list[Container]) -> Container:
    """Return the highest-scoring container. Ties go to the first, which is the outermost."""
    return max(containers, key=lambda container: container.score)


def _best_container_keys(markups: pa.Array) -> pa.Array:
    best = (_best_container(Page(markup).containers) for markup in markups.to_pylist())
    return pa.array(
        [container.key if container.score else None for container in best], pa.int64()
    )


def _host_key(url: str) -> Column:
    host = lower(regexp_extract(url, _HOST_PATTERN, 1))
    return when(host != "", xxhash64(host))
