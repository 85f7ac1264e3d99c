"""Job plans: each builds one lazy DataFrame from its inputs."""
