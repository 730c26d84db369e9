"""Catering-market reports; see :mod:`tallyframe.plans.catering.queries`."""
