"""Operational reports. Each counts an order item once, in its latest state."""

from cubewright.fulfilment.backlog import backlog_ageing_buckets, backlog_daily_history
from cubewright.fulfilment.lead_times import (
    delivery_survival_curve,
    lead_time_percentiles,
    working_days_by_calendar,
)
from cubewright.fulfilment.losses import loss_reason_pareto, payment_outcome_rates
from cubewright.fulfilment.process import (
    agent_daily_workload,
    fulfilment_funnel,
    fulfilment_path_variants,
)
from cubewright.fulfilment.returns import (
    refund_turnaround,
    return_cohort_curves,
    reverse_logistics_backlog,
)
from cubewright.fulfilment.service_levels import (
    customer_sla_compliance,
    promised_delivery_dates,
    seller_sla_scorecard,
)

__all__ = [
    "agent_daily_workload",
    "backlog_ageing_buckets",
    "backlog_daily_history",
    "customer_sla_compliance",
    "delivery_survival_curve",
    "fulfilment_funnel",
    "fulfilment_path_variants",
    "lead_time_percentiles",
    "loss_reason_pareto",
    "payment_outcome_rates",
    "promised_delivery_dates",
    "refund_turnaround",
    "return_cohort_curves",
    "reverse_logistics_backlog",
    "seller_sla_scorecard",
    "working_days_by_calendar",
]
