"""Running totals over a globally sorted table, as the corpus operators use them."""

from ledgerline.operators.ordering import running_totals

__all__ = ["running_totals"]
