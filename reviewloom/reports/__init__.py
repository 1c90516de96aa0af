"""Human-readable reports: data profiles, input audits and product analytics."""
