"""Statistics and models that go beyond the standard reports."""
