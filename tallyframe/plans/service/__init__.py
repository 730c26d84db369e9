"""Pet-walking service reports; see :mod:`tallyframe.plans.service.queries`."""
