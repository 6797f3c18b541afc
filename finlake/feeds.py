"""The feed registry: what a full run requests for each tracked symbol and how.

Each feed names the service path it is fetched from, the request parameters it
accepts, fixed extra parameters, and the typed table its records load into.  The
request grid of a full run is built from these rules; nothing here holds a credential.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Feed:
    name: str
    path: str
    params: tuple[str, ...]
    table: str | None
    extras: dict[str, str] = field(default_factory=dict)
    default_period: str | None = None


# Feed name, service path, accepted request parameters, fixed extras and target table.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed("enterprise_values", "/enterprise-values", ("symbol",), "enterprise_values"),
        Feed("dcf", "/custom-discounted-cash-flow", ("symbol",), "discounted_cash_flow"),
        Feed("earning_call_transcript", "/earning-call-transcript", ("symbol", "year", "quarter"),
             "earnings_transcripts"),
        Feed("cash_flow_statement", "/cash-flow-statement", ("symbol", "year", "period"),
             "cash_flow_statements", {"limit": "400"}),
        Feed("balance_sheet_statement", "/balance-sheet-statement", ("symbol", "year", "period"),
             "balance_sheets", {"limit": "400"}),
        Feed("income_statement", "/income-statement", ("symbol", "year", "period"),
             "income_statements", {"limit": "400"}),
        Feed("ratios", "/ratios", ("symbol", "period"), "financial_ratios"),
        Feed("analyst_estimates", "/analyst-estimates", ("symbol", "period"), "analyst_estimates",
             {"page": "0", "limit": "10"}, default_period="annual"),
        Feed("news_press_releases", "/news/press-releases", ("symbols",), "company_news"),
        Feed("price_target_news", "/price-target-news", ("symbol",), "price_target_news",
             {"page": "0", "limit": "5"}),
        Feed("stock_peers", "/stock-peers", ("symbol",), "stock_peers"),
    )
}

STATEMENT_FEEDS = ("income_statement", "balance_sheet_statement", "cash_flow_statement")
TRANSCRIPT_YEARS = (2024, 2025)
STATEMENT_YEARS = tuple(range(2020, 2026))

# Routing of staged feeds to typed tables by the feed name's first word, in this order.
ROUTES = (
    ("income_statement", "income_statements"),
    ("balance_sheet_statement", "balance_sheets"),
    ("cash_flow_statement", "cash_flow_statements"),
    ("ratios", "financial_ratios"),
    ("analyst_estimates", "analyst_estimates"),
    ("earning_call_transcript", "earnings_transcripts"),
    ("news_press_releases", "company_news"),
)


def full_run_grid() -> list[tuple[str, int | None, int | None, str | None]]:
    """The (feed, year, quarter, period) requests of a full run for one symbol: 33 rows."""
    grid: list[tuple[str, int | None, int | None, str | None]] = []
    for year in TRANSCRIPT_YEARS:
        for quarter in (1, 2, 3, 4):
            grid.append(("earning_call_transcript", year, quarter, None))
    for feed in STATEMENT_FEEDS:
        for year in STATEMENT_YEARS:
            grid.append((feed, year, None, "quarter"))
    grid.append(("ratios", None, None, "annual"))
    grid.append(("ratios", None, None, "quarter"))
    for feed in ("analyst_estimates", "enterprise_values", "dcf", "news_press_releases",
                 "price_target_news"):
        grid.append((feed, None, None, None))
    return grid
