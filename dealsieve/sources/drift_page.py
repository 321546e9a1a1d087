"""Render monitoring reports as self-contained HTML pages from metrics already aggregated in Spark."""

from collections.abc import Mapping, Sequence
from html import escape

from pyspark.sql import Row

from dealsieve.policy import PRECISION_FLOOR, RATE_ALERT_GAP, REVIEW_SEGMENTS

STYLE = """
:root { color-scheme: light dark; --surface: #fcfcfb; --ink: #0b0b0b; --quiet: #52514e; --rule: #f0efec;
        --reference: #2a78d6; --current: #eb6834; --stable: #0ca30c; --drifted: #d03b3b; }
@media (prefers-color-scheme: dark) {
  :root { --surface: #1a1a19; --ink: #ffffff; --quiet: #c3c2b7; --rule: #383835;
          --reference: #3987e5; --current: #d95926; }
}
body { font: 14px/1.5 system-ui, sans-serif; max-width: 56rem; margin: 2rem auto; padding: 0 1rem;
       background: var(--surface); color: var(--ink); }
a { color: inherit; }
section { margin-top: 2.5rem; }
table { width: 100%; border-collapse: collapse; table-layout: fixed; font-variant-numeric: tabular-nums; }
th, td { padding: 4px 8px; text-align: right; overflow: hidden; text-overflow: ellipsis; white-space: pre; }
th { color: var(--quiet); font-weight: 500; border-bottom: 1px solid var(--rule); }
th:first-child, td:first-child { text-align: left; }
tbody tr:hover { background: var(--rule); }
.chart th:first-child { width: 30%; }
.chart th:last-child { width: 42%; }
.bar { height: 8px; margin: 2px 0; border-radius: 0 4px 4px 0; }
.key { display: inline-block; width: 10px; height: 10px; margin-right: 6px; border-radius: 2px; }
.reference { background: var(--reference); }
.current { background: var(--current); }
.stable { color: var(--stable); }
.drifted { color: var(--drifted); }
"""
SAMPLE_NAMES = ("reference", "current")
MAX_LISTED_SEGMENTS = 1000


def render_drift_page(
    means: Sequence[Row],
    drift_results: Sequence[Row],
    distributions: Mapping[str, Sequence[Row]],
) -> str:
    """Render mean drift, a summary of `drift_results`, and each feature's reference and current distributions."""
    overview = _render_table(
        ["Column", "Test", "Statistic", "p-value", "Drift score", "Verdict"],
        [
            [
                f'<a href="#{escape(row.feature)}">{escape(row.feature)}</a>',
                row.test,
                *(
                    _format_number(value)
                    for value in (row.statistic, row.p_value, row.drift_score)
                ),
                _render_status(row.drifted),
            ]
            for row in drift_results
        ],
    )
    sections = "\n".join(
        _render_distribution_section(row, distributions.get(row.feature, []))
        for row in drift_results
    )
    dataset_summary = drift_results[0]
    return _render_page(
        "Prediction drift",
        f"{_render_mean_drift(means)}\n<h2>Distributions</h2>\n<p><strong>{_render_status(dataset_summary.dataset_drift)}</strong>:"
        f" {dataset_summary.n_drifted} of {len(drift_results)} columns moved between the halves.</p>\n{overview}\n{sections}",
    )


def render_monitoring_page(
    means: Sequence[Row],
    worst_segments: Sequence[Row],
    n_segments: int,
    has_labels: bool,
) -> str:
    """Render mean drift and the live precision of `worst_segments` (out of `n_segments`) against `PRECISION_FLOOR`."""
    table_rows = [
        [
            escape(row.segment or "(empty text)"),
            row.dimension,
            f"{row.n_rows:,}",
            _format_number(row.live_precision),
            _render_status(row.below_floor, "Below floor", "Meets floor"),
        ]
        for row in worst_segments
    ]
    precision_html = _render_table(
        ["Segment", "Kind", "Labelled rows", "Live precision", "Verdict"], table_rows
    )
    if not table_rows:
        reason = (
            "No segment has enough labelled decisions yet"
            if has_labels
            else "No label is known yet"
        )
        precision_html = f"<p>{reason}, so precision can't be checked.</p>"
    elif len(table_rows) < n_segments:
        precision_html += f"\n<p>These are the weakest of {n_segments:,} segments; the table monitoring_lines has all.</p>"
    review_segments = " and ".join(
        f"{escape(name)} ({dimension})"
        for dimension, names in REVIEW_SEGMENTS.items()
        for name in names
    )
    return _render_page(
        "Model monitoring",
        f"{_render_mean_drift(means)}\n<h2>Precision against the floor of {PRECISION_FLOOR:.2f}</h2>\n"
        f"<p>Answers are flagged for review in {review_segments}.</p>\n{precision_html}",
    )


def _render_page(title: str, body: str) -> str:
    return (
        '<!doctype html>\n<html lang="en">\n<meta charset="utf-8">\n'
        '<meta name="viewport" content="width=device-width, initial-scale=1">\n'
        f"<title>{title}</title>\n<style>{STYLE}</style>\n<h1>{title}</h1>\n{body}\n</html>\n"
    )


def _render_mean_drift(means: Sequence[Row]) -> str:
    """Render both sample sizes, the positive rate with its alert status, and a table of the remaining means."""
    (rate_row,) = (row for row in means if row.measure == "prediction")
    alert_html = "There are too few rows to compare positive rates."
    if rate_row.alert is not None:
        alert_html = (
            f"<strong>{_render_status(rate_row.alert, 'Alert', 'No alert')}</strong>: the positive rate went from"
            f" {rate_row.reference_mean:.2%} to {rate_row.current_mean:.2%}, a drift of {rate_row.drift:.2f} points."
            f" More than {100 * RATE_ALERT_GAP:.0f} points raise the alert."
        )
    table_rows = [
        [
            row.measure,
            *map(_format_number, (row.reference_mean, row.current_mean, row.drift)),
        ]
        for row in means
        if row is not rate_row
    ]
    return (
        f"<p>The older half of the log (reference) has {rate_row.reference_rows:,} rows, and the newer half (current)"
        f" has {rate_row.current_rows:,}.</p>\n<h2>Positive rate and means</h2>\n<p>{alert_html}</p>\n"
        + _render_table(
            ["Column", "Reference mean", "Current mean", "Drift (%)"], table_rows
        )
    )


def _render_distribution_section(drift_result: Row, distribution: Sequence[Row]) -> str:
    """Render a table of reference and current proportions, with paired bars on a common scale in the last column."""
    shares = [
        [
            row[f"n_{sample}"] / (drift_result[f"n_{sample}"] or 1)
            for sample in SAMPLE_NAMES
        ]
        for row in distribution
    ]
    max_share = max((share for pair in shares for share in pair), default=0) or 1
    table_rows = []
    for row, pair in zip(distribution, shares, strict=True):
        bars = "".join(
            f'<div class="bar {sample}" style="width: {share / max_share:.1%}"></div>'
            for sample, share in zip(SAMPLE_NAMES, pair, strict=True)
        )
        tooltip = f"{row.n_reference:,} reference rows, {row.n_current:,} current rows"
        label = escape(row.label or "(empty text)")
        cells = [
            f'<span title="{label}">{label}</span>',
            *(f"{share:.1%}" for share in pair),
        ]
        table_rows.append([*cells, f'<div title="{tooltip}">{bars}</div>'])
    legend = [
        f'<span class="key {sample}"></span>{sample.title()}' for sample in SAMPLE_NAMES
    ]
    return (
        f'<section id="{escape(drift_result.feature)}" class="chart">\n<h2>{escape(drift_result.feature)}</h2>\n'
        f"<p>{_render_status(drift_result.drifted)}, judged on {drift_result.n_reference:,} reference"
        f" and {drift_result.n_current:,} current values.</p>\n{_render_table(['Value', *legend, ''], table_rows)}\n</section>"
    )


def _render_table(headers: Sequence[str], rows: Sequence[Sequence[str]]) -> str:
    head = "".join(f"<th>{header}</th>" for header in headers)
    body = "\n".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return (
        f"<table>\n<thead><tr>{head}</tr></thead>\n<tbody>\n{body}\n</tbody>\n</table>"
    )


def _render_status(
    failed: bool, fail_label: str = "Drifted", pass_label: str = "Stable"
) -> str:
    return (
        f'<span class="drifted">▲</span> {fail_label}'
        if failed
        else f'<span class="stable">●</span> {pass_label}'
    )


def _format_number(value: float | None) -> str:
    return "–" if value is None else f"{value:,.4f}"
