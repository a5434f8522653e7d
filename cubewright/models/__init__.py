"""Order item models for prediction, forecasting, segmentation, anomaly detection and uplift."""

from cubewright.models.anomalies import fulfilment_anomaly_detection
from cubewright.models.demand import category_demand_forecast
from cubewright.models.prediction import delivery_days_model, rejection_risk_model
from cubewright.models.segments import seller_segments
from cubewright.models.uplift import coupon_uplift_estimate

__all__ = [
    "category_demand_forecast",
    "coupon_uplift_estimate",
    "delivery_days_model",
    "fulfilment_anomaly_detection",
    "rejection_risk_model",
    "seller_segments",
]
