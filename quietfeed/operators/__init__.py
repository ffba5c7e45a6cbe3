"""DataFrame operators over keyed run histories."""
