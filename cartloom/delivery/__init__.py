"""Order fulfillment analytics, from purchase to delivery."""
