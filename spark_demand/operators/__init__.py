"""``DataFrame -> DataFrame`` building blocks of the cleaning, training and forecasting jobs."""
