"""Ticket and game reports over a few made-up rows, against figures worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyframe.plans.game import queries as game
from tallyframe.plans.ticketing import queries as ticketing

D, TS = dt.date, dt.datetime


def order(i, user, day, event, revenue, partner, currency="rub"):
    return (i, user, day, TS.combine(day, dt.time(12)), event, "нет", 0, currency, "mobile", Decimal(revenue), partner, 2, Decimal("1.00"))


@pytest.fixture
def orders(tables):
    """Two regions; one event each in the north, and in the south one sold by both partners."""
    write, _ = tables
    write("fx_rates", [(D(2024, 6, 1), "kzt", 100, Decimal("20.0000"))])
    write("ticket_regions", [(1, "north"), (2, "south")])
    write("ticket_cities", [(1, "c", 1), (2, "d", 2)])
    write("ticket_events", [(1, "e", "concert", "t", 1, "o"), (2, "f", "theatre", "t", 2, "o")])

    june, september = D(2024, 6, 5), D(2024, 9, 5)
    rows = [order(1, "u", june, 1, "60.00", "p"), order(2, "v", june, 2, "100.00", "q", "kzt"), order(3, "u", september, 2, "10.00", "p"),
            order(4, "u", september, 2, "10.00", "p")]
    return write("ticket_purchases", [*rows, rows[0]])


def test_regions(spark, orders):
    got = {r.region_name: tuple(r)[1:] for r in ticketing.regional_profile(spark, orders).collect()}
    assert got == {"north": (1, 1, 1, Decimal("60.00"), 0.25, 0.6), "south": (1, 3, 2, Decimal("40.00"), 0.75, 0.4)}
    growth = {r.region_name: (r.orders_base, r.orders_other, r.growth, r.growth_rank) for r in ticketing.regional_growth(spark, orders).collect()}
    assert growth == {"north": (1, 0, -1.0, 2), "south": (1, 2, 1.0, 1)}


def test_partners(spark, orders):
    got = {r.service_name: r for r in ticketing.partner_efficiency(spark, orders).collect()}
    p, q = got["p"], got["q"]
    assert (p.event_share, p.order_share, p.revenue_share, p.efficiency, p.flagged) == (1.0, 0.75, 0.8, 0.8, False)
    assert (q.event_share, q.order_share, q.revenue_share, q.efficiency, q.flagged) == (0.5, 0.25, 0.2, 0.4, True)


def test_refunds_are_left_out_of_net_revenue(spark, tables):
    day = D(2024, 6, 5)
    folder = tables[0]("ticket_purchases", [order(1, "u", day, 1, "60.00", "p"), order(2, "u", day, 1, "-15.00", "p"), order(3, "u", day, 1, "0.00", "p")])
    assert [tuple(r) for r in ticketing.net_revenue(spark, folder).collect()] == [("rub", Decimal("45.00"), Decimal("60.00"), 1, Decimal("-15.00"))]


def test_races_and_free_purchases(spark, tables):
    write, _ = tables
    write("game_races", [(1, "elf"), (2, "orc")])
    write("game_players", [(i, i == 1, 1 if i < 4 else 2, 1, "RU", 1, D(2024, 1, 1)) for i in range(1, 5)])
    bought = [(1, 30.0), (1, 10.0), (2, 20.0), (3, 0.0), (99, 7.0)]
    folder = write("game_purchases", [(n, user, 10, amount, D(2024, 5, 1), None) for n, (user, amount) in enumerate(bought)])
    got = {r.race_name: r for r in game.race_activity(spark, folder).collect()}
    elf, orc = got["elf"], got["orc"]
    assert (elf.players, elf.buyers, elf.payer_share_buyers, elf.purchases_per_buyer, elf.avg_purchase, elf.spend_per_buyer) == (3, 2, 0.5, 1.5, 20.0, 30.0)
    assert elf.buyer_share == pytest.approx(2 / 3) and (orc.players, orc.buyers, orc.buyer_share, orc.spend_per_buyer) == (1, 0, 0.0, None)
    assert tuple(game.zero_cost_share(spark, folder).first()) == (5, 1, 0.2)
    figures = game.purchase_stats(spark, folder).first()
    assert (figures.purchases, figures.total_amount, figures.median_amount, figures.max_amount) == (5, 67.0, 10.0, 30.0)
