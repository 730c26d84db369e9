"""In-game purchase reports; see :mod:`tallyframe.plans.game.queries`."""
