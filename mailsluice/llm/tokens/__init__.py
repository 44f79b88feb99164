"""Store texts as token ids compressed with static rANS (range asymmetric numeral systems). The entry point is ``store``."""
