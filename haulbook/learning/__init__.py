"""Models trained on fleet records to impute missing values and detect anomalies that validation rules miss."""
