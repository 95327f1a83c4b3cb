"""The banking job: bronze cleaning, silver change capture, gold reports and audits."""
