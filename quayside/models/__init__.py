"""Models trained and scored on Spark. Training never uses events after the cutoff date."""

from quayside.models.demand import forecast_monthly_demand
from quayside.models.late_delivery import predict_late_delivery
from quayside.models.payment_delay import predict_payment_delay

# Each predictor takes the input tables and a cutoff date.
PREDICTORS = {
    "late_delivery": predict_late_delivery,
    "payment_delay": predict_payment_delay,
    "monthly_demand": forecast_monthly_demand,
}
