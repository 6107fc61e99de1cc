"""Models trained on warehouse data: customer tiers, demand and product categories."""
