"""Ticket-sales reports; see :mod:`tallyframe.plans.ticketing.queries`."""
