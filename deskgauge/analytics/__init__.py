"""Workforce, device, application and feedback analytics."""
