"""Generic DataFrame-to-DataFrame operators. They contain no survey-specific logic and stay parallel under key skew."""
