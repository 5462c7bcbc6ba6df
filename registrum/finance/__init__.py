"""Financial reports on fees, revenue and student spending."""

from registrum.finance.ledger import fee_ledger
from registrum.finance.revenue import (
    courses_bought_together,
    monthly_revenue,
    student_spending_page,
    tuition_reconciliation,
)

__all__ = [
    "courses_bought_together",
    "fee_ledger",
    "monthly_revenue",
    "student_spending_page",
    "tuition_reconciliation",
]
