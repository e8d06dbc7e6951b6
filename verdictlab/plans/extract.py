"""The extract command: harvest newest-first pages until every verdict reaches a quota.

The harvest loop of a crawler (fetch a page of 100 newest posts, look each one up,
count labels, stop once every label has ``quota`` posts) is expressed over the
whole dump at once:

1. Candidates are first captures of the forum that score enough and fall in the
   time range, labelled from their latest successful lookup. Their texts are not read.
2. Counts per day and label show how far back the harvest can reach.
3. A distributed sort numbers the candidates since then, newest first (ties by ``sub_id``),
   and cuts them into pages of 100; unlabelled candidates take page slots.
4. Running label counts per page give the first page at which each label reaches
   the quota; the last of those pages is the cutoff.
5. Labelled candidates up to the cutoff get their texts and are appended to the stored posts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictlab.operators import ingest
from verdictlab.operators.labels import LabelSet
from verdictlab.settings import DEFAULT_FORUM, DEFAULT_QUOTA, PAGE_SIZE, stable
from verdictlab.sources import sinks


def _report_pages(progress: DataFrame, labels: LabelSet, last_page: int | None, report: Callable[[str], None]) -> None:
    """Report running label counts page by page, streaming rows to the driver."""
    shown = progress if last_page is None else progress.where(F.col("page") <= F.lit(last_page))
    wide = shown.groupBy("page").pivot("label", list(labels.labels)).agg(F.first("n_cum")).orderBy("page")
    for row in wide.toLocalIterator():
        counts = ", ".join(f"{short} {row[label] or 0}" for label, short in zip(labels.labels, labels.short_names))
        report(f"page {row['page']}: {counts}")


def extract_posts(
    submissions: DataFrame,
    post_info: DataFrame,
    labels: LabelSet,
    store_path: str | None = None,
    forum: str = DEFAULT_FORUM,
    start_epoch: int | None = None,
    end_epoch: int = 0,
    quota: int = DEFAULT_QUOTA,
    page_size: int = PAGE_SIZE,
    report: Callable[[str], None] | None = print,
) -> DataFrame:
    """Harvest posts and append them to the stored posts at ``store_path``.

    Keeps the fewest leading pages in which every label has at least ``quota``
    posts; all pages if some label never does; none if ``quota <= 0``. Returns the
    harvested posts (post_id, label, header, content, created_at).
    """
    columns = ["sub_id", "created_utc", "label", "title"]
    cands = stable(ingest.candidates(submissions, post_info, labels, forum, start_epoch, end_epoch).select(*columns))
    if quota <= 0:
        cands = cands.limit(0)
    horizon = ingest.harvest_horizon(cands, labels, quota, page_size)
    pages = ingest.paged(cands if horizon is None else cands.where(F.col("created_utc") >= horizon), page_size)
    progress = ingest.harvest_progress(pages.select("page", "label"), labels)
    cutoff = ingest.quota_cutoff(progress, labels, quota)
    kept = pages.where(F.col("label").isNotNull())
    if cutoff is not None:
        kept = kept.where(F.col("page") <= F.lit(cutoff))
    if report is not None and cutoff != 0:
        _report_pages(progress, labels, cutoff, report)
    batch = stable(ingest.project_posts(ingest.with_texts(kept.select(*columns), submissions)))
    if store_path is not None:
        sinks.append_posts(batch, store_path)
    return batch
