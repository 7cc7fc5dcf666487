"""Readers for the project's inputs."""
