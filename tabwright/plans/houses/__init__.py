"""House price prediction from labelled training data."""
