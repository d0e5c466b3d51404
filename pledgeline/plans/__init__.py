"""The steps of the promise job, from first reservations to the published line table."""
