"""Compare analytics queries with pure-Python references that use the clean lines and are independent of the SQL."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, groupby, pairwise, product
from operator import attrgetter
from statistics import fmean, linear_regression, median
from types import SimpleNamespace

import numpy as np
import pytest

from tests.support import assert_same_rows, line, collect_tuples, write_tables
from tillroll.plans.registry import all_queries

DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)
CHARGES = {"SHIP": "shipping"}


def generate_lines() -> list[SimpleNamespace]:
    """Generate distinct lines over 14 months (one empty), with many ties and some double-processed orders."""
    rng = random.Random(8)
    lines = []
    trading_days = [*range(0, 110, 3), *range(150, 420, 3)]
    for invoice_no in range(260):
        time = (
            datetime(2023, 1, 5, rng.choice([9, 14])) + rng.choice(trading_days) * DAY
        )
        customer = rng.choice(
            [None, None, None, "big", "big", *map(str, range(3 + invoice_no // 12))]
        )
        country = rng.choice([None, *"AAAAAABCDEFGHIJKLM"])
        sign = -1 if invoice_no % 6 == 0 else 1
        for code in rng.sample(
            ["SHIP", "MUG", "JUG", "PAN", "POT", None], rng.randint(1, 4)
        ):
            item = {
                "code": code,
                "text": rng.choice(["RED", "BLUE", None]),
                "quantity": sign * rng.randint(1, 4),
            }
            item |= {
                "price": rng.choices([2.0, 2.5, 0.25, 40.0], [12, 6, 1, 1])[0],
                "customer": customer,
            }
            delay = MINUTE * (rng.random() < 0.05)
            lines.append(
                {
                    "invoice": f"{'C' * (sign < 0)}{invoice_no}",
                    "time": time + delay,
                    "country": country,
                    **item,
                }
            )
            if invoice_no % 20 == 1:
                lines.append(
                    {
                        "invoice": f"{invoice_no}b",
                        "time": time + invoice_no // 100 * DAY,
                        "country": country,
                        **item,
                    }
                )
    for row in lines:
        row |= {"revenue": row["quantity"] * row["price"], "day": row["time"].date()}
    return [SimpleNamespace(**row, month=row["day"].replace(day=1)) for row in lines]


LINES = generate_lines()
SALES = [row for row in LINES if row.quantity > 0]
CANCELLED = [row for row in LINES if row.quantity < 0]
REGISTERED_SALES = [row for row in SALES if row.customer]
LATEST_SALE_TIME = max(row.time for row in SALES)
MONTHS = [date(2023 + offset // 12, offset % 12 + 1, 1) for offset in range(14)]


def by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*keys)(row) if keys else ()].append(row)
    return groups


def revenue(rows) -> float:
    return float(sum(row.revenue for row in rows))


def units(rows) -> float:
    return float(sum(row.quantity for row in rows))


def distinct(rows, name) -> int:
    return len(by(rows, name).keys() - {None})


def share(part, total):
    return 100 * part / total if total else None


def rank_by_revenue(groups):
    return enumerate(
        sorted(groups.items(), key=lambda group: (-revenue(group[1]), group[0])),
        start=1,
    )


def filter_merchandise(rows):
    return [row for row in rows if row.code and row.code not in CHARGES]


def segments(rows) -> dict[str, tuple]:
    """Return (recency, frequency, monetary, rfm_score, segment) for each customer."""
    snapshot = max(row.time for row in rows) + DAY
    metrics = {
        customer: (
            (snapshot - max(by(sales, "time"))).days,
            distinct(sales, "invoice"),
            revenue(sales),
        )
        for customer, sales in by(rows, "customer").items()
        if customer
    }
    quartiles = np.percentile(
        [recency for recency, *_ in metrics.values()], [25, 50, 75]
    )

    def score_by_rank(customer, metric_index):
        rank = sorted(
            metrics, key=lambda other: (metrics[other][metric_index], other)
        ).index(customer)
        return max(1, math.ceil(4 * rank / (len(metrics) - 1)))

    def assign_segment(r, f, m):
        if r >= 3:
            return (
                "Champions"
                if min(f, m) >= 3
                else "Loyal Customers" if f >= 2 else "Promising"
            )
        return "At Risk" if r == 2 and f >= 2 else "Lost / Inactive"

    scores = {
        customer: (
            4 - sum(quartiles < metrics[customer][0]),
            score_by_rank(customer, 1),
            score_by_rank(customer, 2),
        )
        for customer in metrics
    }
    return {
        customer: (*metrics[customer], "".join(map(str, score)), assign_segment(*score))
        for customer, score in scores.items()
    }


def country_group_revenue():
    sales_with_country = [row for row in SALES if row.country]
    groups = defaultdict(list)
    for rank, (country, rows) in rank_by_revenue(by(sales_with_country, "country")):
        groups[country if rank <= 10 else "Other"] += rows
    for name, rows in groups.items():
        counts = distinct(rows, "invoice"), len(by(rows, "customer"))
        yield name, distinct(rows, "country"), revenue(rows), *counts, share(
            revenue(rows), revenue(sales_with_country)
        )


def revenue_cube():
    for flags in product([False, True], repeat=3):
        groups = defaultdict(list)
        for row in SALES:
            values = row.month, row.country, "Registered" if row.customer else "Guest"
            groups[
                tuple(value if flag else None for flag, value in zip(flags, values))
            ].append(row)
        for key, rows in groups.items():
            yield *flags, *key, revenue(rows), units(rows), distinct(
                rows, "invoice"
            ), distinct(rows, "customer")


def monthly_growth():
    totals = [revenue(by(SALES, "month")[month]) for month in MONTHS]
    for i, (month, total) in enumerate(zip(MONTHS, totals)):
        growth = (
            share(total - totals[i - lag], totals[i - lag]) if i >= lag else None
            for lag in (1, 12)
        )
        yield month.year, month.month, total, *growth, sum(
            totals[i + 1 - month.month : i + 1]
        )


def weekday_hour_profile():
    for weekday, hour in product(range(7), range(24)):
        rows = [
            row
            for row in SALES
            if (row.time.weekday(), row.time.hour) == (weekday, hour)
        ]
        yield f"{date(2024, 1, 1 + weekday):%A}", hour, len(rows), distinct(
            rows, "invoice"
        ), revenue(rows)


def guest_revenue_share():
    monthly_sales = [
        (f"{month:%Y-%m}", rows) for month, rows in by(SALES, "month").items()
    ]
    for period, rows in [*monthly_sales, ("all", SALES)]:
        guest_sales = by(rows, "customer")[None]
        shares = share(len(guest_sales), len(rows)), share(
            revenue(guest_sales), revenue(rows)
        )
        yield period, len(rows), revenue(rows), len(guest_sales), revenue(
            guest_sales
        ), *shares


def revenue_by_charge_kind():
    for (month, month_sales), kind in product(
        by(SALES, "month").items(), ["shipping", "merchandise"]
    ):
        if rows := [
            row for row in month_sales if CHARGES.get(row.code, "merchandise") == kind
        ]:
            metrics = (
                len(rows),
                distinct(rows, "invoice"),
                revenue(rows),
                share(revenue(rows), revenue(month_sales)),
            )
            yield month.year, month.month, kind, *metrics


def rolling_daily_kpis():
    first_day = min(row.day for row in SALES)
    for day in (
        first_day + offset * DAY
        for offset in range((LATEST_SALE_TIME.date() - first_day).days + 1)
    ):
        sales_1d, sales_7d, sales_30d = (
            [row for row in SALES if 0 <= (day - row.day).days < window_days]
            for window_days in (1, 7, 30)
        )
        rolling_metrics = (
            revenue(sales_7d),
            revenue(sales_30d),
            distinct(sales_30d, "customer"),
        )
        yield day, revenue(sales_1d), distinct(sales_1d, "invoice"), *rolling_metrics


def top_merchandise_by_country():
    for country, sales in by(
        [row for row in filter_merchandise(SALES) if row.country and row.text],
        "country",
    ).items():
        for rank, (key, rows) in rank_by_revenue(by(sales, "code", "text")):
            yield country, rank, *key, revenue(rows), units(rows), distinct(
                rows, "invoice"
            )


def product_pareto():
    product_sales = [row for row in SALES if row.code and row.text]
    products = list(rank_by_revenue(by(product_sales, "code", "text")))
    total = revenue(product_sales)
    for (rank, (key, rows)), running_total in zip(
        products, accumulate(revenue(rows) for _, (_, rows) in products)
    ):
        yield *key, revenue(rows), rank, running_total, share(
            running_total, total
        ), running_total - revenue(rows) < 0.8 * total


def product_catalog():
    for code, rows in by([row for row in SALES if row.code], "code").items():
        by_description = by([row for row in rows if row.text], "text")
        most_frequent = min(
            by_description, key=lambda text: (-len(by_description[text]), text)
        )
        latest = min(
            by_description,
            key=lambda text: (
                LATEST_SALE_TIME - max(by(by_description[text], "time")),
                text,
            ),
        )
        yield code, most_frequent, latest, len(by_description), min(
            by(rows, "time")
        ), max(by(rows, "time")), len(rows), code in CHARGES


def price_history():
    for code, rows in by([row for row in REGISTERED_SALES if row.code], "code").items():
        daily_counts = {
            day: Counter(row.price for row in sales)
            for day, sales in by(rows, "day").items()
        }
        modal_prices = {
            day: max(sorted(counts), key=counts.get)
            for day, counts in daily_counts.items()
        }
        runs = [
            list(days) for _, days in groupby(sorted(modal_prices), modal_prices.get)
        ]
        for days, next_days in pairwise([*runs, [None]]):
            yield code, days[0], next_days[0], modal_prices[days[0]], len(days)


def price_elasticity():
    for code, rows in by(filter_merchandise(REGISTERED_SALES), "code").items():
        fit = linear_regression(
            [math.log(row.price) for row in rows],
            [math.log(row.quantity) for row in rows],
        )
        yield code, len(rows), distinct(rows, "price"), *fit


def segment_history():
    for month in by(SALES, "month"):
        for customer, rfm in segments(
            [row for row in SALES if row.month <= month]
        ).items():
            yield month, customer, *rfm


def segment_migration():
    previous_rfm = segments(
        [row for row in SALES if row.time <= LATEST_SALE_TIME - 90 * DAY]
    )
    transitions = {
        customer: (previous_rfm.get(customer, ["New"])[-1], rfm[-1])
        for customer, rfm in segments(SALES).items()
    }
    origin_counts = Counter(origin for origin, _ in transitions.values())
    for transition, customer_count in Counter(transitions.values()).items():
        recent_sales = [
            row
            for row in REGISTERED_SALES
            if row.time > LATEST_SALE_TIME - 90 * DAY
            and transitions[row.customer] == transition
        ]
        yield *transition, customer_count, share(
            customer_count, origin_counts[transition[0]]
        ), revenue(recent_sales)


def segment_top_products():
    labels = {customer: rfm[-1] for customer, rfm in segments(SALES).items()}
    for segment, size in Counter(labels.values()).items():
        segment_sales = [
            row
            for row in filter_merchandise(REGISTERED_SALES)
            if labels[row.customer] == segment
        ]
        for rank, (code, rows) in rank_by_revenue(by(segment_sales, "code")):
            buyer_count = distinct(rows, "customer")
            yield segment, rank, code, revenue(rows), buyer_count, share(
                buyer_count, size
            )


def cohort_retention():
    cohorts = {
        customer: min(by(rows, "month"))
        for customer, rows in by(REGISTERED_SALES, "customer").items()
    }
    for cohort, size in Counter(cohorts.values()).items():
        for month_offset, month in enumerate(MONTHS[MONTHS.index(cohort) :]):
            rows = [
                row
                for row in REGISTERED_SALES
                if row.month == month and cohorts[row.customer] == cohort
            ]
            active_count = distinct(rows, "customer")
            yield cohort, month_offset, size, active_count, revenue(rows), share(
                active_count, size
            )


def repurchase_intervals():
    for customer, rows in by(REGISTERED_SALES, "customer").items():
        order_times = sorted(
            min(by(order, "time")) for order in by(rows, "invoice").values()
        )
        if gaps := [
            (later - earlier) / DAY for earlier, later in pairwise(order_times)
        ]:
            recency_days = (LATEST_SALE_TIME - order_times[-1]) / DAY
            yield customer, len(order_times), fmean(gaps), median(gaps), max(
                gaps
            ), recency_days, recency_days > max(gaps)


def customer_concentration():
    for country, rows in by(
        [row for row in REGISTERED_SALES if row.country], "country"
    ).items():
        spend, total = sorted(
            map(revenue, by(rows, "customer").values()), reverse=True
        ), revenue(rows)
        gini = sum(abs(x - y) for x, y in product(spend, spend)) / (
            2 * len(spend) * total
        )
        top_decile = sum(spend[: math.ceil(len(spend) / 10)])
        yield country, len(spend), total, share(spend[0], total), share(
            top_decile, total
        ), gini


def double_processed_invoices():
    orders_by_content = defaultdict(list)
    for (customer, invoice), rows in by(
        REGISTERED_SALES, "customer", "invoice"
    ).items():
        content = frozenset(by(rows, "code", "quantity", "price"))
        orders_by_content[customer, content].append(
            (min(by(rows, "time")), invoice, revenue(rows))
        )
    for (customer, _), orders in orders_by_content.items():
        for (previous_time, previous_invoice, _), (time, invoice, amount) in pairwise(
            sorted(orders)
        ):
            if time - previous_time <= DAY:
                yield customer, invoice, previous_invoice, (
                    time - previous_time
                ) // MINUTE, amount


def inconsistent_invoices():
    for invoice, rows in by(SALES, "invoice").items():
        if len(times := by(rows, "time")) > 1:
            yield invoice, 1, distinct(rows, "country"), min(times), max(times), len(
                rows
            ), revenue(rows)


def price_outliers():
    for code, rows in by([row for row in SALES if row.code], "code").items():
        median_price = median(row.price for row in rows)
        for row in rows:
            if not median_price / 5 <= row.price <= median_price * 5:
                direction = "high" if row.price > median_price else "low"
                yield row.invoice, code, row.time, float(
                    row.quantity
                ), row.price, median_price, direction


def cancellation_rates():
    for group_cols in (["country", "month"], ["country"], ["month"], []):
        for rows in by(LINES, *group_cols).values():
            invoice_counts = Counter(
                invoice.startswith("C") for invoice in by(rows, "invoice")
            )
            rate = (
                math.floor(1000 * invoice_counts[True] / invoice_counts.total() + 0.5)
                / 10
            )
            key = rows[0].country or "" if "country" in group_cols else None, (
                rows[0].month if "month" in group_cols else None
            )
            yield "_".join(group_cols) or "total", *key, invoice_counts[
                False
            ], invoice_counts[True], rate


def net_revenue_by_product():
    for code in by(LINES, "code").keys() - {None}:
        sales = by(SALES, "code")[code]
        cancellations = by(CANCELLED, "code")[code]
        gross = (units(sales), revenue(sales))
        refunded = (-units(cancellations), -revenue(cancellations))
        yield code, *gross, *refunded, revenue(sales + cancellations), share(
            -units(cancellations), units(sales)
        )


def match_cancellations():
    for row in CANCELLED:
        candidates = (
            by(SALES, "customer", "code")[row.customer, row.code]
            if row.customer and row.code
            else []
        )
        time, invoice = max(
            ((sale.time, sale.invoice) for sale in candidates if sale.time <= row.time),
            default=[None] * 2,
        )
        cancellation = (
            row.invoice,
            row.code,
            row.customer,
            row.time,
            float(row.quantity),
        )
        yield *cancellation, invoice, time, time and (row.time - time) // MINUTE


def build_dashboard_model():
    dimensions = {
        name: [None, *sorted(by(SALES, name).keys() - {None})]
        for name in ("customer", "code", "country")
    }
    labels = {customer: rfm[-1] for customer, rfm in segments(SALES).items()}
    products = {
        code: (description, is_charge)
        for code, description, *_, is_charge in product_catalog()
    }
    country_groups = {name for name, *_ in country_group_revenue()} | {None}
    for row in SALES:
        facts = (
            int(f"{row.day:%Y%m%d}"),
            *(
                members.index(getattr(row, name))
                for name, members in dimensions.items()
            ),
        )
        facts += (row.invoice, float(row.quantity), row.price, row.revenue, row.day)
        country_fields = row.country, (
            row.country if row.country in country_groups else "Other"
        )
        yield *facts, row.customer, labels.get(row.customer), row.code, *products.get(
            row.code, [None] * 2
        ), *country_fields


QUERIES = all_queries()
EXPECTED = {name: function for name, function in globals().items() if name in QUERIES}


@pytest.mark.background
@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_python_reference(spark, tmp_path, name):
    raw_lines = [
        line(
            invoice_no=row.invoice,
            stock_code=row.code,
            description=row.text,
            quantity=row.quantity,
            invoice_date=f"{row.time:%d/%m/%Y %H:%M}",
            unit_price=row.price,
            customer_id=row.customer,
            country=row.country,
        )
        for row in LINES + LINES[::9]
    ]
    expected = list(EXPECTED[name]())
    assert expected
    assert_same_rows(
        collect_tuples(QUERIES[name](spark, write_tables(tmp_path, raw_lines))),
        expected,
    )
